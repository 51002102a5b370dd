"""Records of CSV files, found in parallel however large a file is.

A line feed ends a record unless a quoted field holds it, so where a record begins
depends on the quotes before it. Files are read line by line in blocks, and each line
tells two things: whether it ends within a quoted field, if it starts outside one, and
whether it closes a quoted field that an earlier line left open. Only lines with a
quote take part, and only as a few flags.

A quote opens a field only as the field's first character, and closes it only before a
comma or a line end. A field that opens and never closes so is plain text up to the
next comma. A stray quote therefore costs at most its own record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadprep.functions import col
from roadprep.session import stage

# A quote and the text after it, up to the next quote that is not doubled.
_OPENED = r'"[^"]*+(?:""[^"]*+)*+'
_CLOSED = _OPENED + r'"(?=,|\z)'
# Whole fields, each with the comma before it, then one that is still open at the end.
_ENDS_OPEN = rf'(?:,(?:{_CLOSED}|(?!{_OPENED}\z)[^,]*+))*+,{_OPENED}\z'

Keep = Callable[[DataFrame, str], DataFrame]


def split_fields(record: Column) -> Column:
    """The fields of a record, without the quotes around them; an empty field is NULL."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf",({_CLOSED}|[^,]*+)"), F.lit(1))
    return F.transform(fields, lambda field: F.nullif(_unquoted(field), F.lit("")))


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf"^{_CLOSED}\z"), inner).otherwise(field)


def read_records(spark: SparkSession, path: str, source_column: str | None = None,
                 keep: Keep = stage) -> tuple[DataFrame, DataFrame]:
    """The header and the data records of a folder of CSV files, as source_file and record.

    The first record of a file is its header. A carriage return before a record's line
    end is dropped, also where a file mixes both line ends; within a quoted field it
    stays. Empty records are left out. ``source_file`` is the given partition column when
    the files sit in ``name=value`` folders, else the file's own name. ``keep`` stores the
    lines, so that later steps see the same blocks.
    """
    files = spark.read.option("lineSep", "\n").text(path)
    source = col(source_column) if source_column in files.columns else F.col("_metadata.file_name")
    lines = keep(files.select(
        source.cast("string").alias("source_file"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line")), "lines")
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    heads = blocks.groupBy("file").agg(F.min_by("first", "block").alias("place"))
    # Each line of a header or of a record with several lines, and where its record starts.
    special = keep(joined_lines(line_flags(lines), blocks).withColumn("header", F.lit(False))
                   .unionByName(heads.select("place", F.col("place").alias("start"), F.lit(True).alias("header")))
                   .groupBy("place").agg(F.min("start").alias("start"), F.max("header").alias("header")), "joined-lines")
    pieces = F.array_sort(F.collect_list(F.struct("block", "place", "line")))
    several = (lines.join(special, "place").groupBy("start")
               .agg(F.first("source_file").alias("source_file"), F.array_join(pieces["line"], "\n").alias("record"),
                    F.max("header").alias("header")))
    single = lines.join(special, "place", "left_anti").select("source_file", F.col("line").alias("record"))
    data = single.unionByName(several.where("not header").select("source_file", "record"))
    return tuple(part.select("source_file", F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
                 for part in (several.where("header"), data))


def line_flags(lines: DataFrame) -> DataFrame:
    """For lines at which a quoted field may cross a line end: ``opens`` and ``closes``, ``reopens``.

    ``opens``: read from outside any quotes, the line ends within a quoted field.
    ``closes``: read from within one, that field ends here; ``reopens``: and another is
    open at the end. A field counts as open only if the next line with a quote that
    could close it does so properly.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    within = F.concat(F.lit('"'), text)
    flags = lines.where(F.contains("line", F.lit('"'))).select(
        "file", "block", "place", F.concat(F.lit(","), text).rlike("^" + _ENDS_OPEN).alias("opens"),
        F.when(~within.rlike(rf"^{_OPENED}\z"), within.rlike("^" + _CLOSED)).alias("closes"),
        within.rlike(rf'^{_OPENED}"{_ENDS_OPEN}').alias("reopens")).where("opens or closes is not null")
    after = Window.partitionBy("file", "block").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (flags.groupBy("file", "block")
              .agg(F.min(F.when(F.col("closes").isNotNull(), F.struct("place", "closes")))["closes"].alias("closes"))
              .select("file", "block", F.last("closes", True).over(later).alias("closed_later")))
    closed = F.coalesce("closed_next", "closed_later", F.lit(False))
    return (flags.withColumn("closed_next", F.last("closes", True).over(after)).join(blocks, ["file", "block"])
            .select("file", "block", "place", (F.col("opens") & closed).alias("opens"), "closes",
                    (F.col("reopens") & closed).alias("reopens"))
            .where("opens or closes"))


def joined_lines(flags: DataFrame, blocks: DataFrame) -> DataFrame:
    """place and start of every line of a record with several lines.

    Whether a line starts within quotes follows from the last line before it that ends
    the same way from outside and from within, and from how many have changed sides
    since. Only lines at which a quoted field crosses a line end are put in order here.
    """
    order = Window.partitionBy("file").orderBy("block", "place")
    outside, within = F.col("opens").cast("int"), F.when(F.col("closes"), F.col("reopens")).otherwise(True).cast("int")
    turned = (flags.select("file", "block", "place", outside.alias("outside"), within.alias("within"))
              .withColumn("turns", F.sum((F.col("outside") > F.col("within")).cast("int")).over(order))
              .withColumn("fixed", F.last(F.when(F.expr("outside = within"), F.struct("outside", "turns")), True).over(order)))
    open_after = F.pmod(F.coalesce(F.expr("fixed.outside + turns - fixed.turns"), "turns"), F.lit(2)) == 1
    ends = (turned.withColumn("open_after", open_after)
            .withColumn("open_before", F.lag("open_after", 1, False).over(order))
            .withColumn("start", F.last(F.when(~F.col("open_before"), F.col("place")), True).over(order))
            .select("file", "start", "open_before", F.lag("block").over(order).alias("from_block"),
                    F.lag("place").over(order).alias("from_place"), F.col("block").alias("to_block"),
                    F.col("place").alias("to_place")).where("open_before"))
    # A stretch of lines from one block to a later one has a part in each block between.
    parts = blocks.select(F.col("file").alias("same_file"), "block", "first", "last")
    return (ends.join(parts, F.expr("file = same_file and from_block < to_block and block between from_block and to_block"),
                      "left")
            .select("start", F.when(F.expr("block > from_block"), F.col("first"))
                    .otherwise(F.col("from_place") + (F.col("from_place") > F.col("start")).cast("int")).alias("begin"),
                    F.when(F.expr("block < to_block"), F.col("last")).otherwise(F.col("to_place")).alias("end"))
            .where("begin <= end").select("start", F.explode(F.sequence("begin", "end")).alias("place")))
