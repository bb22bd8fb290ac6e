"""Secrets in texts, told apart from examples by how many owners share them.

Patterns find what looks like a secret. Whether it is one shows in the whole
corpus: an example from a manual is copied by many owners, a live credential
belongs to one. All candidates are hashed and counted by distinct repositories and
owners. Candidates without a telling name or form, any long word of mixed letters
and digits, only count as secrets if few owners have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep
from ledgerflow.sources.tables import read_folder_table

# Kinds in the order of the patterns. Each has a pattern, the group with the secret
# and the secret's least length.
KINDS = ("assign", "access", "hex", "other")
PATTERNS = (
    (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    (r"AKIA[A-Z0-9]{14,}", 0, 18),
    (r"[0-9a-f]{16,}", 0, 16),
    (r"(?<![A-Za-z0-9+/=_.@-])[A-Za-z0-9+=_-]{20,}+(?![/.@])", 0, 20),
)
OTHER = len(KINDS) - 1
# A secret found with more owners is an example.
MAX_OWNERS = 2
# A live-looking secret has letters, digits and so many different characters.
MIN_CHARACTERS = 8


def _looks_live(secret: Column) -> Column:
    return (
        secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(secret, ""))) >= MIN_CHARACTERS)
    )


def _matches(kind: int) -> Column:
    """Matches of one kind, in order: kind, gap before it, size, and hash if it is a candidate."""
    pattern, group, least = PATTERNS[kind]

    def describe(match: Column, gap: Column) -> Column:
        secret = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(kind).alias("kind"),
            gap.alias("gap"),
            F.length(match).alias("size"),
            F.when(F.length(secret) >= least, F.unhex(F.sha2(secret, 256))).alias("secret"),
            _looks_live(secret).alias("looks_live"),
        )

    # What a split leaves are the gaps between the matches, and the rest after the last.
    found = f"found{kind}"
    gaps = F.when(F.size(found) > 0, F.transform(F.split("text", pattern), lambda part: F.length(part)))
    return F.zip_with(found, F.slice(F.coalesce(gaps, F.array().cast("array<int>")), F.lit(1), F.size(found)), describe)


def _with_matches(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``matches`` of all kinds."""
    found = {f"found{kind}": F.regexp_extract_all("text", F.lit(pattern[0]), F.lit(0)) for kind, pattern in enumerate(PATTERNS)}
    return docs.withColumns(found).withColumn("matches", F.concat(*map(_matches, range(len(KINDS))))).drop("text", *found)


def _spans(matched: DataFrame) -> DataFrame:
    """Candidates with their places in code points: row, repository, kind, first, end, secret, looks_live."""
    in_kind = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        matched.select("row", "repository", F.posexplode("matches").alias("place", "match"))
        .select("row", "repository", "place", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_kind))
        .withColumn("first", F.col("end") - F.col("size"))
        .where("secret is not null")
    )
    # Other candidates count only where no named or well-formed one is.
    named = F.col("kind") != OTHER
    by_place = Window.partitionBy("row").orderBy("first")
    up_to_here = by_place.rangeBetween(Window.unboundedPreceding, 0)
    from_here = by_place.rangeBetween(0, Window.unboundedFollowing)
    return (
        placed.withColumns(
            {
                "named_end": F.max(F.when(named, F.col("end"))).over(up_to_here),
                "named_first": F.min(F.when(named, F.col("first"))).over(from_here),
            }
        )
        .where(
            named
            | (
                F.col("looks_live")
                & (F.coalesce("named_end", F.lit(0)) <= F.col("first"))
                & (F.coalesce("named_first", F.col("end")) >= F.col("end"))
            )
        )
        .select("row", "repository", "kind", "first", "end", "secret", "looks_live")
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """secret, repositories, owners: in how many distinct ones each secret occurs.

    ``candidates`` has secret and repository. The owner is what comes before the
    last slash of a repository's name, or all of it. Each secret is reduced to its
    distinct repositories before it is counted, so a common one is no burden.
    """
    places = candidates.select("secret", F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    by_owner = places.groupBy("secret", F.regexp_replace("repository", "/[^/]*$", "").alias("owner")).agg(
        F.count("*").alias("repositories")
    )
    return by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, repository: str = "source") -> DataFrame:
    """One row per document: doc_id and ``spans``, its secrets by place.

    A span has first and end (in code points, end exclusive), kind (its place in
    ``KINDS``), repositories and owners (how many distinct ones have the secret)
    and live (it looks like one and at most ``MAX_OWNERS`` have it). Secrets that a
    name or their form gives away are listed even where they are examples. NULL
    texts are empty; rows without a ``repository`` share one; repeated rows have
    their own result each.
    """
    texts = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.coalesce("text", F.lit("")).alias("text"))
    matched = keep(_with_matches(texts.withColumn("row", F.monotonically_increasing_id())), "secret-matches")
    candidates = keep(_spans(matched), "secret-candidates")
    live = F.col("looks_live") & (F.col("owners") <= MAX_OWNERS)
    spans = (
        candidates.join(ownership(candidates), "secret")
        .withColumn("live", live)
        .where((F.col("kind") != OTHER) | F.col("live"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first", "kind", "end", "repositories", "owners", "live"))).alias("spans"))
    )
    nothing = F.array().cast(spans.schema["spans"].dataType)
    return matched.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))


def span_list(spans: Column | str) -> Column:
    """Spans as text: kind:first:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", names[span["kind"]], span["first"], span["end"])))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document.

    Columns: doc_id, n_assign, n_access, n_hex (spans of these kinds), base_sha256
    (of their list), spans (the list of all spans), n_live (those that belong to few
    owners), n_examples (those that many owners share).
    """
    found = find_secrets(read_folder_table(spark, folder, "documents"))

    def count(condition) -> Column:
        return F.size(F.filter("spans", condition)).cast("long")

    return found.select(
        "doc_id",
        count(lambda span: span["kind"] == KINDS.index("assign")).alias("n_assign"),
        count(lambda span: span["kind"] == KINDS.index("access")).alias("n_access"),
        count(lambda span: span["kind"] == KINDS.index("hex")).alias("n_hex"),
        F.sha2(span_list(F.filter("spans", lambda span: span["kind"] != OTHER)), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        count(lambda span: span["live"]).alias("n_live"),
        count(lambda span: span["owners"] > MAX_OWNERS).alias("n_examples"),
    )
