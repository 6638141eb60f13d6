"""Delivered text files cut into records, with several tasks at work on one large file.

A file is read in pieces: lines of a CSV or JSON Lines file, and what stands between commas in a JSON array. Whether a
piece begins inside quotes, and how deep in brackets, depends on all text before it. Both follow from sums: quotes
flip one bit, and a piece changes the depth by one of two amounts, for either value of that bit. So each block of a
file is summed up by itself, the few sums of a file's blocks are added in order, and every piece then knows its
place. Records keep their text as delivered; nothing is parsed and written anew.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.operators.joins import join_small
from unifeed.session import written

# What parts the pieces of a file, by format. No valid text has a backslash right before it that escapes it.
_BETWEEN = {"csv": "\n", "jsonl": "\n", "json": ","}
_WHITE = " \t\r\n"
_ORDER = ["block", "at"]


def file_id(spark: SparkSession, path: str) -> str:
    """A path in the form that Spark reports for a file it reads."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given)
    return re.sub("^file:/+", "file:/", whole.toUri().toString())


def _pieces(spark: SparkSession, paths: list[str], kind: str) -> DataFrame:
    exact = [re.sub(r"([*?{}\[\]\\])", r"\\\1", p) for p in paths]  # or these signs would stand for other names
    return spark.read.option("lineSep", _BETWEEN[kind]).text(exact).select(
        F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("path"), F.lit(kind).alias("kind"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.regexp_replace("value", "\\A\ufeff", "").alias("text"))


def _depth(text: Column) -> Column:
    """Brackets opened less brackets closed."""
    return F.length(F.translate(text, "]}", "")) - F.length(F.translate(text, "[{", ""))


def _summed(pieces: DataFrame) -> DataFrame:
    """Each piece with its number of ``quotes``, and the depth it adds if it begins ``outside`` or ``inside`` quotes."""
    plain = F.when(F.col("kind") == "json", F.regexp_replace("text", r"(?s)\\.", "")).otherwise(F.col("text"))
    quotes = F.when(F.col("kind") == "jsonl", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit(""))))
    quoted = r'"[^"]*+(?:"|\z)'
    deep = lambda text: F.when(F.col("kind") == "json", _depth(F.regexp_replace(text, quoted, ""))).otherwise(0)
    return pieces.select("*", quotes.alias("quotes"), deep(plain).alias("outside"), deep(F.concat(F.lit('"'), plain)).alias("inside"))


def _before(*keys: str) -> Window:
    return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)


def _sum(column: str | Column, window: Window) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _placed(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces that know whether a record ``starts`` and ``ends`` with them; and per file, how its text ends."""
    here = _before("path", "block", "at")
    even = F.col("passed") % 2 == 0
    pick = lambda a, b: F.when(even, F.col(a)).otherwise(F.col(b))
    rows = written(_summed(pieces).withColumn("passed", _sum("quotes", here)).select(
        "*", pick("outside", "inside").alias("if_out"), pick("inside", "outside").alias("if_in")).select(
        "*", _sum("if_out", here).alias("deep_out"), _sum("if_in", here).alias("deep_in")).drop("outside", "inside"), "file-pieces")
    earlier = _before("path", "block")
    blocks = rows.groupBy("path", "kind", "block").agg(*[F.sum(c).alias(c) for c in ("quotes", "if_out", "if_in")]).withColumn(
        "begins_in", _sum("quotes", earlier) % 2 == 1)
    blocks = blocks.withColumn("adds", F.when(F.col("begins_in"), F.col("if_in")).otherwise(F.col("if_out"))).withColumn(
        "depth", _sum("adds", earlier))
    files = blocks.groupBy("path", "kind").agg((F.sum("quotes") % 2 == 1).alias("open_quote"), F.sum("adds").alias("open_brackets"))
    known = join_small(rows, blocks.select("path", "block", "begins_in", "depth"), ["path", "block"])
    own = lambda a, b: F.when(F.col("begins_in"), F.col(b)).otherwise(F.col(a))
    free = lambda quotes: (quotes + F.col("begins_in").cast("int")) % 2 == 0
    before = F.col("depth") + own("deep_out", "deep_in")
    return known.select("path", "kind", "block", "at", "text", (free(F.col("passed")) & (before <= 1)).alias("starts"),
                        (free(F.col("passed") + F.col("quotes")) & (before + own("if_out", "if_in") <= 1)).alias("ends")), files


def records(spark: SparkSession, paths: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """The records of CSV, JSON and JSON Lines files, and the files that are damaged.

    ``paths`` names the files of each format. Records have ``path`` (as ``file_id`` gives it), ``kind``,
    ``record_no`` from 0 and ``text``. A CSV file's record 0 is its header; elsewhere numbers start at 1 too.
    Blank lines are no records, and a byte order mark is dropped. Damaged files have a ``fault``: a CSV file that ends
    inside quotes, a JSON file that isn't one array, a value that isn't JSON. Their records are left in.
    """
    parts = [_pieces(spark, files, kind) for kind, files in paths.items() if files]
    if not parts:
        return (spark.createDataFrame([], "path string, kind string, record_no long, text string"),
                spark.createDataFrame([], "path string, fault string"))
    pieces = parts[0]
    for part in parts[1:]:
        pieces = pieces.unionByName(part)
    placed, files = _placed(pieces)
    lines = F.col("kind") != "json"
    placed = placed.where(~(lines & F.col("starts") & (F.trim("text", F.lit(_WHITE)) == "")))
    # A record's number is that of the records that end before the piece, in its block and in earlier ones.
    ended = F.col("ends").cast("long")
    blocks = placed.groupBy("path", "block").agg(F.sum(ended).alias("n")).select(
        "path", "block", _sum("n", _before("path", "block")).alias("earlier"))
    numbered = join_small(placed.withColumn("number", _sum(ended, _before("path", "block", "at"))), blocks, ["path", "block"]).select(
        "path", "kind", (F.col("earlier") + F.col("number") + F.when(F.col("kind") == "csv", 0).otherwise(1)).alias("record_no"),
        *_ORDER, "text", (F.col("starts") & F.col("ends")).alias("whole"))
    between = F.when(F.col("kind") == "json", ",").otherwise("\n")
    joined = numbered.where("not whole").groupBy("path", "kind", "record_no").agg(
        F.array_sort(F.collect_list(F.struct(*_ORDER, "text"))).alias("parts")).select(
        "path", "kind", "record_no", F.array_join(F.transform("parts", lambda p: p["text"]), "\0").alias("text")).withColumn(
        "text", F.replace("text", F.lit("\0"), between))
    found = numbered.where("whole").select(*joined.columns).unionByName(joined)

    last = found.groupBy("path").agg(F.max("record_no").alias("last"))
    found = join_small(found, last, "path")
    array = F.col("kind") == "json"
    opened = ~array | (F.col("record_no") > 1) | F.col("text").rlike(r"\A[ \t\r\n]*\[")
    closed = ~array | (F.col("record_no") < F.col("last")) | F.col("text").rlike(r"\][ \t\r\n]*\z")
    text = F.when(array & (F.col("record_no") == 1), F.regexp_replace("text", r"\A[ \t\r\n]*\[", "")).otherwise(F.col("text"))
    text = F.when(array & (F.col("record_no") == F.col("last")), F.regexp_replace(text, r"\][ \t\r\n]*\z", "")).otherwise(text)
    text = F.when(F.col("kind") == "csv", F.regexp_replace(text, r"\r\z", "")).otherwise(F.trim(text, F.lit(_WHITE)))
    found = written(found.select("path", "kind", "record_no", (opened & closed).alias("framed"), text.alias("text"), "last").where(
        ~(array & (F.col("last") == 1) & (F.col("text") == "") & F.col("framed"))).drop("last"), "file-records")
    # With a second element after it, a text counts as two only if it is one JSON value.
    value = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("text"), F.lit(",0]"))) == 2, F.lit(False))
    faults = files.select("path", F.when((F.col("kind") == "csv") & F.col("open_quote"), "ends inside quotes").when(
        (F.col("kind") == "json") & (F.col("open_quote") | (F.col("open_brackets") != 0)), "is not one JSON array").alias("fault")).unionByName(
        found.select("path", F.when(~F.col("framed"), "is not one JSON array").when((F.col("kind") != "csv") & ~value, "holds a text that is not JSON").alias("fault")))
    # A file without any text has no pieces, but is no array either.
    arrays = spark.createDataFrame([(file_id(spark, p),) for p in paths.get("json", [])], "path string")
    faults = faults.unionByName(arrays.join(files, "path", "left_anti").withColumn("fault", F.lit("is not one JSON array")))
    faults = written(faults.where("fault is not null").groupBy("path").agg(F.min("fault").alias("fault")), "file-faults")
    return found.drop("framed"), faults


# A field after its comma, quoted or plain.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_values(record: Column) -> Column:
    """The fields of a CSV record as an array of texts."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def with_header(found: DataFrame) -> DataFrame:
    """CSV records with their ``names`` and ``fields``; header records go. Other records have neither."""
    headers = found.where("kind = 'csv' and record_no = 0").select("path", csv_values(F.col("text")).alias("names"))
    rows = found.where("kind != 'csv' or record_no > 0").withColumn("fields", F.when(F.col("kind") == "csv", csv_values(F.col("text"))))
    return join_small(rows, headers, "path", "left")


def csv_field(name: str) -> Column:
    """A field by its header name; null if the header or a short record lacks it."""
    place = F.array_position("names", F.lit(name)).cast("int")
    return F.when(place > 0, F.get("fields", place - 1))
