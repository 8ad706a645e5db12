"""Find credentials in texts and tell leaked ones from examples by who holds them.

Patterns give candidate values with their places. Each value is counted over the whole corpus by distinct owner and
repository: a value that many owners or many repositories hold is a copied example, any other looks live. Bare keys,
which no pattern can tell from other long tokens, are reported only if they look live. Everything runs as built-in
column functions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bourse.llm.tables import kept, read_table

#: A value is a widely copied example if so many owners hold it, or so many repositories of any owners. A repository
#: with a leaked key may have some copies of its own, so it takes more of them.
COPIED_OWNERS, COPIED_REPOSITORIES = 3, 100


class Kind(NamedTuple):
    """A pattern; its matches count if ``value`` (a group number) has at least ``shortest`` characters."""

    name: str
    pattern: str
    value: int
    shortest: int


BASE_KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Long tokens of mixed characters, such as keys pasted without a name.
BARE_KEY = Kind("key", r"[A-Za-z0-9+/_-]{32,}", 0, 32)


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """The kind's matches as (start, rank, end, kind, digest), counted in code points.

    The text between matches comes from a split at the same pattern, so lengths alone give every position.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], kind.pattern, kind.value)
        return F.struct(end.alias("at"), F.when(
            F.length(value) >= kind.shortest,
            F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), value.alias("value"))))
            .otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda state: state["found"])
    return F.transform(F.when(text.rlike(kind.pattern), found).otherwise(empty), lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind.name).alias("kind"),
        F.md5(x["value"]).alias("digest")))


def _mixed(text: Column) -> Column:
    """Spans of bare keys that hold lower-case and upper-case letters and digits."""
    mixed = BARE_KEY._replace(pattern=r"(?<![A-Za-z0-9+/_-])(?=[a-zA-Z+/_-]*[0-9])"
                                      r"(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}")
    return spans_of(text, mixed, len(BASE_KINDS))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: doc_id, ``spans``, ``live`` and ``copied``.

    ``docs`` has doc_id, text and the two columns that name who holds a text. A span has start, end (exclusive),
    kind and digest; all arrays are in order of start. ``copied`` holds the digests of values that at least
    COPIED_OWNERS owners or COPIED_REPOSITORIES repositories hold, ``live`` all others. Null texts have no spans. A null owner or repository
    counts as one of its own, and rows that repeat a doc_id share ``live`` and ``copied``.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.sort_array(F.concat(*[spans_of(text, kind, rank) for rank, kind in enumerate(BASE_KINDS)])).alias("base"),
        _mixed(text).alias("keys"))
    loose = F.filter("keys", lambda key: ~F.exists("base", lambda x: (x["start"] < key["end"]) & (key["start"] < x["end"])))
    found = kept(found.withColumn("keys", loose), "secrets")

    values = found.select("doc_id", "owner", "repository",
                          F.explode(F.array_distinct(F.transform(F.concat("base", "keys"), lambda x: x["digest"])))
                          .alias("digest"))
    # distinct holders first, so that a value copied everywhere is a few rows by the time its owners are counted
    holders = (values.select("digest", "owner", "repository").distinct()
               .groupBy("digest", "owner").agg(F.count("*").alias("repositories")))
    spread = holders.groupBy("digest").agg(
        ((F.count("*") >= COPIED_OWNERS) | (F.sum("repositories") >= COPIED_REPOSITORIES)).alias("spread"))
    of_doc = (values.select("doc_id", "digest").join(spread, "digest").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("spread"), F.col("digest"))).alias("live"),
        F.collect_set(F.when(F.col("spread"), F.col("digest"))).alias("copied"))
        .withColumnRenamed("doc_id", "of_doc"))
    none = F.array().cast("array<string>")
    joined = found.join(of_doc, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left").select(
        "doc_id", "base", "keys", F.coalesce("live", none).alias("live"), F.coalesce("copied", none).alias("copied"))
    live_keys = F.filter("keys", lambda key: F.array_contains("live", key["digest"]))
    return joined.select("doc_id", F.sort_array(F.concat("base", live_keys)).alias("spans"), "live", "copied")


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; its source counts as the owner and the document itself as the repository."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_KINDS))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(name: str) -> Column:
        return count(lambda x: x["kind"] == name)

    return found.select(
        "doc_id", *[of_kind(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS],
        F.sha2(described(base), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"),
        count(lambda x: F.array_contains("live", x["digest"])).alias("n_live"),
        count(lambda x: F.array_contains("copied", x["digest"])).alias("n_copied"))
