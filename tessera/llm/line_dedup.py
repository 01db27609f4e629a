"""Lines that many documents share, removed from all of them but one."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tessera.workspace import stored


BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line as it is compared: blanks stripped at both ends, A-Z lower-cased, all else as it is."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Remove every line whose key has ``min_chars`` characters and occurs in ``min_docs`` documents.

    The document with the largest id that holds such a line keeps it, as often as it has it. Returns
    the rows of ``docs`` with their new text, ``n_lines`` (before) and ``n_dropped``; columns of
    these two names are replaced. A null or empty text is one empty line. Repeated ids count as one
    document. Rows without an id count towards no line's documents and lose the lines that others
    share.

    Only 128-bit hashes of line keys, with the line's document and position, are shuffled and
    counted; a line that a third of all documents hold is summed up within each task first. The
    texts move once, to be put together again from the positions that stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    cut = F.split("text", "\n", -1)
    lines = stored(rows.select("id", "version", F.posexplode(cut).alias("pos", "line"))
                   .withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
                   .select("id", "version", "pos", F.xxhash64("key").alias("h1"),
                           F.xxhash64(F.lit("second"), "key").alias("h2")), "line-hashes")
    # Stored, so that the join below sees plain shuffles on both sides and can split a frequent line.
    shared = stored(lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
                    .where(F.col("docs") >= min_docs), "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("in_id"), F.col("version").alias("in_version"))
               .agg(F.collect_set("pos").alias("gone")))
    found = rows.join(dropped.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("in_id"))
                      & (F.col("version") == F.col("in_version")), "left").withColumn("lines", cut)
    stay = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda i: F.get("lines", i))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(
        *[F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n")).alias(c) if c == text_col
          else F.col("row").getField(c).alias(c) for c in kept],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
