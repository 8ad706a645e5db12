"""Drop boilerplate lines that recur across documents, whatever their variable fields hold.

Lines are parsed as in a log-template tree: the number of tokens and the leading tokens choose a leaf, and inside a leaf
a token that is rare at its position is a variable field. What remains is the line's template. A template that many
documents use is boilerplate, and all its lines go. Copies of one document repeat all their lines together, so documents
count once for each distinct look. A document with enough lines of its own looks like one of these, any other like one of
the lines it shares; so the lines of copied documents stay for a duplicate search to deal with.
Everything runs as built-in column functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bourse.llm.tables import kept, read_table

LEADING_TOKENS = 3
SHORTEST_LINE = 3
FIELD = "<*>"
#: A template recurs if documents of so many looks use it, however many there are in all.
RECURRING_DOCUMENTS = 10
#: Lines that few documents share must make up this part of a document, or it counts as a copy of others.
OWN_LINES = 0.2
#: Tokens of a template that must be fixed.
FIXED_TOKENS = 0.5


def _leaf(line: Column) -> Column:
    """The line's leaf in the tree; null for lines too short to be a template."""
    tokens = F.split(F.trim(line), " ")
    leading = F.transform(F.slice(tokens, 1, LEADING_TOKENS), lambda t: F.when(t.rlike("[0-9]"), FIELD).otherwise(t))
    return F.when(F.size(tokens) >= SHORTEST_LINE, F.xxhash64(F.size(tokens), leading))


def _recurring(uses: DataFrame, key: str) -> DataFrame:
    """Keys of ``uses(key, look)`` that documents of enough different looks share."""
    return (uses.select(key, "look").distinct().groupBy(key).agg(F.count("*").alias("looks"))
            .filter(F.col("looks") >= RECURRING_DOCUMENTS).select(key))


def _common_leaves(documents: DataFrame) -> DataFrame:
    """For each document with leaves that many looks share: of_doc, of_text, its look and these leaves."""
    seen = kept(documents.select("doc_id", "text_key", F.explode(F.array_distinct(F.array_compact("lines.leaf")))
                                 .alias("leaf")), "leaves")
    shared = kept(seen.groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") >= RECURRING_DOCUMENTS)
                  .select("leaf", F.lit(True).alias("shared")), "shared-leaves")
    own = F.when(F.col("shared").isNull(), F.col("leaf"))
    common = F.when(F.col("shared"), F.col("leaf"))
    looks = (seen.join(shared, "leaf", "left").groupBy("doc_id", "text_key").agg(
        F.when(F.count(own) >= OWN_LINES * F.count("*"), F.min(own)).otherwise(F.min(common)).alias("look"),
        F.collect_set(common).alias("leaves")))
    uses = kept(looks.select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), "look",
                             F.explode("leaves").alias("leaf")), "looks")
    return (uses.join(kept(_recurring(uses, "leaf"), "common-leaves"), "leaf").groupBy("of_doc", "of_text", "look")
            .agg(F.collect_set("leaf").alias("leaves")))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """For each document with boilerplate lines: doc_id, text_key and ``dropped``, the numbers of these lines from 0."""
    marked = F.transform(F.split("text", "\n"), lambda line, nth: F.struct(
        nth.alias("nth"), _leaf(line).alias("leaf"), line.alias("line")))
    documents = docs.select("doc_id", F.xxhash64("text").alias("text_key"), marked.alias("lines"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    lines = documents.join(kept(_common_leaves(documents), "wanted").hint("merge"), same).select(
        "doc_id", "text_key", "look", F.explode(F.filter("lines", lambda x: F.array_contains("leaves", x["leaf"])))
        .alias("own")).select("doc_id", "text_key", "look", "own.*")
    masked = F.regexp_replace(F.trim("line"), r"(?<!\S)[^\s0-9]*+[0-9]\S*+", FIELD)
    lines = kept(lines.select(
        "doc_id", "text_key", "look", "nth", "leaf", masked.alias("line")), "lines")
    # read back, the join shuffles both sides itself, and Spark can split a line that very many documents have
    templates = kept(_templates(lines), "line-templates")
    used = (lines.join(templates, ["leaf", "line"]).groupBy("template", "look", "doc_id", "text_key").agg(
        F.collect_set("nth").alias("nth")))
    used = kept(used, "templates")
    return (used.join(_recurring(used, "template"), "template").groupBy("doc_id", "text_key")
            .agg(F.array_distinct(F.flatten(F.collect_list("nth"))).alias("dropped")))


def _templates(lines: DataFrame) -> DataFrame:
    """The template of every distinct line in the leaves, where enough of its tokens are fixed."""
    distinct = lines.groupBy("leaf", "line").agg(F.count("*").alias("n"))
    tokens = distinct.select("leaf", "line", "n", F.posexplode(F.split("line", " ")).alias("at", "token"))
    fixed = (tokens.groupBy("leaf", "at", "token").agg(F.sum("n").alias("n")).filter(F.col("n") >= RECURRING_DOCUMENTS)
             .select("leaf", "at", "token", F.lit(True).alias("fixed")))
    marked = tokens.join(fixed, ["leaf", "at", "token"], "left").withColumn(
        "token", F.when(F.col("fixed"), F.col("token")).otherwise(FIELD))
    return (marked.groupBy("leaf", "line").agg(F.sort_array(F.collect_list(F.struct("at", "token"))).alias("tokens"))
            .filter(F.size(F.filter("tokens", lambda t: t["token"] != FIELD)) >= FIXED_TOKENS * F.size("tokens"))
            .select("leaf", "line", F.xxhash64("leaf", "tokens").alias("template")))


def drop_recurring_lines(docs: DataFrame, dropped: str = "dropped_lines") -> DataFrame:
    """``docs`` without boilerplate lines, and a column that lists the numbers of the lines dropped from each text.

    ``docs`` has doc_id and text; other columns stay as they are. All rows stay, even if nothing of their text does.
    Null texts stay null, repeated rows are treated alike, and a table of few documents loses nothing.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = recurring_lines(docs).select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), "dropped")
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    left = F.filter(F.split("text", "\n"), lambda line, nth: ~F.array_contains("dropped", nth))
    joined = rows.join(found.hint("merge"), same, "left").withColumn(
        "text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    return joined.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name)
                           for name in docs.columns if name != dropped],
                         F.coalesce(F.sort_array("dropped"), F.array().cast("array<int>")).alias(dropped))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).withColumn("n_dropped", F.size("dropped_lines"))
