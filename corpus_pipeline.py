"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns the documents to go on with; the last returns
the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.exact_copies import drop_exact_copies
from ledgerflow.llm.mixing import mix_documents
from ledgerflow.llm.near_copies import drop_near_copies
from ledgerflow.llm.packing import pack_table
from ledgerflow.llm.tables import keep
from ledgerflow.llm.toxicity import drop_toxic
from ledgerflow.sources.tables import read_folder_table

STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_documents),
    ("packing", pack_table),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read back."""
    docs = read_folder_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
