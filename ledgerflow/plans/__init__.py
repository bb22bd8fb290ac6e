"""The jobs: batch reports, live indexes, messaging, file loads and exports, and monitors of growing tables."""
