"""Quality rules over words and over lines that a host repeats across documents.

Lines such as menus and notices stand in many documents of one host. Each
normalised line is hashed and its documents per host are counted; lines above
the limit are removed, and a document that loses most of its words is
rejected. Everything is built from Spark's own functions.

Copies of a document also repeat each other's lines, but never beside text of
their own. A line therefore counts once for every different text beside which
it stands, however little of the page that text is. A line changed in one of
many copies is no such text: it stands where the other copies go on with a
common line, while a template leaves the same place open on most of its pages.
Copies are so left whole, for a duplicate search to settle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.frames import broadcast_if_small, let, settled

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
LINE_DOCUMENTS = 20  # a line may stand in so many documents of a host, however large the host is
MOST_REMOVED = 50  # percent of a document's words

_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, _SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text, first occurrences included."""

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda at, k: F.coalesce(F.least(F.get(starts, k + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    def repeated(ranked: Column) -> Column:
        same = lambda x, k: F.coalesce(x["code"] == F.get(ranked, k)["code"], F.lit(False))
        twice = F.filter(ranked, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def counted(codes: Column) -> Column:
        ranked = F.sort_array(F.transform(codes, lambda code, k: F.struct(code.alias("code"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(let(ranked, repeated))

    windows = F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), counted))


def line_code(line: Column) -> Column:
    """Hash of a line without case, digits' values and the width of white space."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"[0-9]+", "0"), _SPACE, " "))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _combined(lines: Column) -> Column:
    """One hash for a set of line hashes; combining it with that of a part leaves the hash of the others."""
    return F.aggregate(F.array_distinct(lines), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _beside_own_text(common: DataFrame) -> DataFrame:
    """Common lines (``host``, ``line``) of the rows that have text of their own, with its hash (``own``)."""
    own_words = F.col("n_words") - F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    own_lines = F.col("n_lines") - F.size("lines")

    def gaps(x: Column, k: Column) -> Column:
        before = x["at"] - F.coalesce(F.get("lines", k - 1)["at"], F.lit(-1)) - 1
        after = F.coalesce(F.get("lines", k + 1)["at"], F.col("n_lines")) - x["at"] - 1
        return F.struct(x["line"].alias("line"), before.alias("before"), after.alias("after"), (k == 0).alias("first"))

    own = F.col("content").bitwiseXOR(_combined(F.col("lines.line"))).alias("own")
    each = (own_words / own_lines).alias("each")  # words of an own line
    beside = common.where(own_lines > 0).select("row", "host", each, own, F.inline(F.transform("lines", gaps)))
    beside = settled(beside, "line-gaps")
    usual = lambda gap: (F.avg((F.col(gap) > 0).cast("int")) >= 0.5).alias(f"open_{gap}")
    places = broadcast_if_small(beside.groupBy("host", "line").agg(usual("before"), usual("after")))
    found = F.when(F.col("open_after"), F.col("after")).otherwise(0) + F.when(F.col("first") & F.col("open_before"), F.col("before")).otherwise(0)
    rows = beside.join(places, ["host", "line"]).groupBy("row").agg(F.sum(found * F.col("each")).alias("words"))
    return beside.join(rows.where("words > 0").select("row"), "row").select("host", "line", "own")


def judged_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """Quality figures and verdict of every row, and the lines to remove.

    The first result has ``id_column``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``removed_words`` and ``kept``; the second ``id_column`` and ``gone`` (line
    hashes) for documents that lose lines. A null text has no words and fails;
    rows without a host count as one host; repeated rows are judged each, with
    equal results; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), text.alias("text"))
    split = texts.select("id", "host", "text", words_of(F.col("text")).alias("words"), _lines(F.col("text")).alias("lines"))
    figures = settled(
        split.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "host",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            F.transform("lines", lambda x, k: F.struct(k.alias("at"), line_code(x).alias("line"), F.size(words_of(x)).alias("words"))).alias("lines"),
        ).withColumn("content", _combined(F.col("lines.line"))),
        "line-figures",
    )

    def above(rows: DataFrame, text: str) -> DataFrame:
        """Lines (``host``, ``line``) with more than ``LINE_DOCUMENTS`` different values of ``text``."""
        counted = rows.groupBy("host", "line").agg(F.countDistinct(text).alias("documents"))
        return broadcast_if_small(counted.where(F.col("documents") > LINE_DOCUMENTS).select("host", "line"))

    once = figures.select("host", "content", F.explode(F.array_distinct("lines.line")).alias("line"))
    every = figures.select("row", "id", "host", "n_words", "n_lines", "content", F.inline("lines"))
    listed = F.sort_array(F.collect_list(F.struct("at", "line", "words"))).alias("lines")
    common = every.join(above(once, "content"), ["host", "line"]).groupBy("row", "id", "host", "n_words", "n_lines", "content").agg(listed)
    common = settled(common, "common-lines")
    repeated = above(_beside_own_text(common), "own")
    removed = settled(common.select("row", "id", "host", F.inline("lines")).join(repeated, ["host", "line"]), "removed-lines")
    lost = removed.groupBy("row").agg(F.sum("words").alias("removed_words"))

    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    judged = figures.drop("lines", "n_lines", "content").join(lost, "row", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    depleted = F.col("removed_words") * 100 > F.col("n_words") * MOST_REMOVED
    verdict = judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "removed_words", (~failed & ~depleted).alias("kept"),
    )
    return verdict, removed.groupBy(F.col("id").alias(id_column)).agg(F.collect_set("line").alias("gone"))


def without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose hash is in ``gone``; a null ``gone`` removes none."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(gone, line_code(line)))
    return F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n"))
