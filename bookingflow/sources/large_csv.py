"""Records of a CSV file that is larger than one task's memory.

Spark reads the file in byte ranges, line by line. A line break ends a record unless it
stands in a quoted field, and it does if the quotes before it are odd in number. So one pass
counts the quotes of each range, their running total tells in which state every range
starts, and a second pass puts lines together to records, each task by itself. A record that
crosses ranges leaves one piece in each, and these are joined in the end.

Only ranges go through one place: one small row each, and at most two pieces of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingflow.plans.workspace import written
from bookingflow.sources.landing import BLANK_LINE

UTF8_BOM = b"\xef\xbb\xbf"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as bytes, with the start of the range that they were read in."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))


def _records_of_ranges(inside: dict[int, bool], encoding: str):
    """Map function: records from lines. ``inside`` says which ranges start in a quoted
    field. ``piece`` is 0 for whole records, 1 for the last one of a range if it goes on, 2
    for what a range adds to a record that began before it."""

    def records(batches):
        import pyarrow as pa

        start, n, parts, quoted, piece = None, 0, [], False, 0
        rows: list[tuple[int, int, int, str]] = []

        def end(piece):
            nonlocal n, parts
            if parts:
                rows.append((start, n, piece, b"\n".join(parts).decode(encoding)))
                n += 1
                parts = []

        def batch():
            done = [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.string()))]
            rows.clear()
            return pa.RecordBatch.from_arrays(done, ["start", "n", "piece", "raw_record"])

        for lines in batches:
            for at, line in zip(lines.column(0).to_pylist(), lines.column(1).to_pylist()):
                if at != start:
                    end(piece or 1)
                    start, n, quoted = at, 0, inside[at]
                    piece = 2 if quoted else 0
                    line = line.removeprefix(UTF8_BOM) if at == 0 else line
                parts.append(line.removesuffix(b"\r"))
                quoted ^= line.count(b'"') % 2 == 1
                if not quoted:
                    end(piece)
                    piece = 0
            if rows:
                yield batch()
        end(piece or 1)
        if rows:
            yield batch()

    return records


def read_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``start``, ``n`` and ``raw_record`` of every record that isn't blank, the header
    included; ``start`` and ``n`` give the order in the file.

    ``encoding`` is any charset in which line breaks and quotes are single bytes as in
    ASCII. Bytes that it doesn't allow fail the job. The result is a table of its own, so
    that the file is read twice in all.
    """
    text = F.decode("line", "ISO-8859-1")  # one character for each byte
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    ranges = _lines(spark, path).groupBy("start").agg(F.sum(quotes).alias("quotes")).orderBy("start").collect()
    inside, total = {}, 0
    for r in ranges:
        inside[r["start"]] = total % 2 == 1
        total += r["quotes"]
    schema = "start long, n long, piece int, raw_record string"
    found = written(_lines(spark, path).mapInArrow(_records_of_ranges(inside, encoding), schema), "records")
    # Two pieces for each range at most.
    pieces = found.filter("piece > 0").withColumn("of", F.sum(F.when(F.col("piece") == 1, 1).otherwise(0)).over(Window.orderBy("start", "n")))
    in_order = F.array_sort(F.collect_list(F.struct("start", "n", "raw_record")))
    joined = pieces.groupBy("of").agg(in_order.alias("all")).select(F.col("all")[0]["start"].alias("start"), F.col("all")[0]["n"].alias("n"), F.array_join("all.raw_record", "\n").alias("raw_record"))
    return found.filter("piece = 0").select("start", "n", "raw_record").unionByName(joined).filter(~F.col("raw_record").rlike(BLANK_LINE))
