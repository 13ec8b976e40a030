"""The landing zone: delivered files, their validation and their records.

A landing zone is a DataFrame of arrivals with ``file_id``, ``path`` (URI named
``{Dataset}_{yyyyMMdd}.{ext}``), ``arrived_at``, ``declared_encoding`` (NULL if the partner
announced none), ``byte_size`` and ``content`` (the bytes). :func:`read_landing_folder`
builds it from a folder with Spark's ``binaryFile`` source; an arrivals table with the
same columns works as well.

Files are parsed with Spark expressions: each file is one row, so files are parsed in
parallel across tasks, and records are exploded from there. Only files in a charset other
than UTF-8, ISO-8859-1, US-ASCII and windows-1252 are decoded by Python, inside the tasks.

Parsing rules: decode with the declared charset, else UTF-8; a leading byte-order mark
and a CR before a line end are not data; line one is the header; fields split on ``;``;
double quotes enclose a field that may hold ``;`` or a line break; blank lines are
skipped; an empty field is NULL. A record whose field count differs from the header's is
malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingflow.functions.headers import REVENUE_RAW_COLUMN, bronze_revenue_header_col

LANDING_COLUMNS = ("file_id", "path", "arrived_at", "declared_encoding", "byte_size", "content")

# A record: runs of characters other than quote and line feed, or quoted sections that
# may hold line feeds; an unclosed quote runs to the end of the file.
RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?)++'
# A field: starts at the record start or after a ';' and holds unquoted text or quoted
# sections that may hold ';'.
FIELD_PATTERN = r'(?<=^|;)(?:[^";]++|"[^"]*+"?)*+'
BLANK_LINE = r"^\s*$"

# Leading bytes of container formats that are not CSV: zip (xlsx), gzip, PDF.
ZIP_MAGIC = "504B0304"
GZIP_MAGIC = "1F8B"
PDF_MAGIC = "25504446"
UTF8_BOM = "EFBBBF"

UTF8_NAMES = ("UTF-8", "UTF8")
LATIN1_NAMES = ("ISO-8859-1", "ISO8859-1", "LATIN1", "LATIN-1", "ISO_8859_1")
ASCII_NAMES = ("US-ASCII", "ASCII")
WINDOWS_NAMES = ("WINDOWS-1252", "CP1252", "CP-1252")
# The characters of bytes 80 to 9F in windows-1252; five of them stand for none.
WINDOWS_CHARACTERS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
WINDOWS_BYTES = "".join(map(chr, (b for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D))))


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Arrivals of a landing folder (recursively), one row per file. ``arrived_at`` is the
    file's modification time; no charset is declared. Spark leaves files of no bytes out."""
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return raw.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        F.col("modificationTime").alias("arrived_at"),
        F.lit(None).cast("string").alias("declared_encoding"),
        F.col("length").alias("byte_size"),
        "content",
    )


def file_name(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"[^/]*$", 0)


def feed_of(path: str | Column = "path") -> Column:
    """A short name for the folder holding the file: one partner feed. It is a hash, which
    a partition folder can be named after as it is."""
    p = F.col(path) if isinstance(path, str) else path
    return F.concat(F.lit("f"), F.lower(F.hex(F.xxhash64(F.regexp_extract(p, r"^(.*)/[^/]*$", 1)))))


def dataset_of(path: str | Column = "path") -> Column:
    """The file name's part before the first ``_``."""
    return F.substring_index(file_name(path), "_", 1)


def name_date(path: str | Column = "path") -> Column:
    """The ``yyyyMMdd`` date after the first ``_`` of the name; NULL if not a valid date."""
    digits = F.regexp_extract(file_name(path), r"^[^_]*_([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def _magic(content: Column, hex_prefix: str) -> Column:
    n = len(hex_prefix) // 2
    return F.substring(content, 1, n) == F.unhex(F.lit(hex_prefix))


def _charset(enc: Column) -> Column:
    """The charset that Spark expressions decode; NULL for all others."""
    return (
        F.when(enc.isin(*UTF8_NAMES), "UTF-8")
        .when(enc.isin(*LATIN1_NAMES), "ISO-8859-1")
        .when(enc.isin(*ASCII_NAMES), "US-ASCII")
        .when(enc.isin(*WINDOWS_NAMES), "windows-1252")
    )


def _decoded_by_python(contents, charsets):
    """Texts in any charset that Python knows; None for unknown ones and invalid bytes."""
    import pandas as pd

    texts = []
    for content, charset in zip(contents, charsets):
        try:
            texts.append(None if content is None else bytes(content).decode(charset))
        except (LookupError, ValueError):
            texts.append(None)
    return pd.Series(texts, dtype="object")


def _decodable(content: Column, charset: Column) -> Column:
    raw = content.cast("string")
    return (
        F.when(charset == "UTF-8", F.is_valid_utf8(raw))
        .when(charset == "ISO-8859-1", F.lit(True))
        .when(charset == "US-ASCII", ~F.decode(content, "ISO-8859-1").rlike(r"[\x{80}-\x{FF}]"))
        .when(charset == "windows-1252", ~F.decode(content, "ISO-8859-1").rlike(r"[\x{81}\x{8D}\x{8F}\x{90}\x{9D}]"))
        .otherwise(F.lit(True))  # Python tells
    )


def _decoded(content: Column, charset: Column) -> Column:
    body = F.when(_magic(content, UTF8_BOM), F.substring(content, 4, F.length(content))).otherwise(content)
    latin = F.decode(body, "ISO-8859-1")
    text = (
        F.when(charset == "ISO-8859-1", latin)
        .when(charset == "windows-1252", F.translate(latin, WINDOWS_BYTES, WINDOWS_CHARACTERS))
        .otherwise(F.decode(body, "UTF-8"))
    )
    return _cleaned(text)


def _cleaned(text: Column) -> Column:
    """Decoded text without a byte-order mark and without CR before line ends."""
    return F.regexp_replace(F.regexp_replace(text, r"^\x{FEFF}", ""), r"\r(?=\n|$)", "")


def rate_files(landing: DataFrame) -> DataFrame:
    """Adds ``dataset``, ``delivery_date``, ``feed``, ``status``, ``n_lines`` and ``text``
    (the decoded content, NULL unless the bytes are a decodable CSV).

    ``status`` is ``wrong_type`` (name not ``.csv``, zip, gzip or PDF bytes, or a NUL
    byte, which only files declared as UTF-16 or UTF-32 may hold), else ``bad_encoding``
    (bytes invalid in the declared charset, UTF-8 if none, or a charset that nobody knows),
    else ``empty`` (no bytes, or no non-blank line after the first), else ``ok``.
    """
    content = F.col("content")
    enc = F.upper(F.trim(F.coalesce("declared_encoding", F.lit("UTF-8"))))
    wrong_type = (
        ~F.lower(file_name()).endswith(".csv")
        | _magic(content, ZIP_MAGIC)
        | _magic(content, GZIP_MAGIC)
        | _magic(content, PDF_MAGIC)
        | ((F.instr(content.cast("string"), F.unhex(F.lit("00")).cast("string")) > 0) & ~enc.rlike("^UTF[-_ ]?(16|32)"))
    )
    charset = _charset(enc)
    by_python = F.pandas_udf(_decoded_by_python, "string")(F.when(charset.isNull() & ~wrong_type, content), enc)
    staged = landing.select(
        "*",
        dataset_of().alias("dataset"),
        name_date().alias("delivery_date"),
        feed_of().alias("feed"),
        F.when(wrong_type, "wrong_type").when(~_decodable(content, charset), "bad_encoding").alias("_pre"),
        charset.alias("_charset"),
        by_python.alias("_by_python"),
    )
    foreign = F.col("_charset").isNull()
    staged = staged.withColumn("_pre", F.coalesce("_pre", F.when(foreign & F.col("_by_python").isNull(), "bad_encoding")))
    text = F.when(F.col("_pre").isNull(), F.when(foreign, _cleaned(F.col("_by_python"))).otherwise(_decoded(content, F.col("_charset"))))
    staged = staged.select("*", text.alias("text"))
    lines = F.split(F.col("text"), "\n")
    n_lines = F.size(F.filter(lines, lambda line, i: (i > 0) & ~line.rlike(BLANK_LINE)))
    n_lines = F.when(F.col("text").isNull() | (F.size(lines) < 2), F.lit(0)).otherwise(n_lines)
    status = F.coalesce(F.col("_pre"), F.when(n_lines == 0, "empty").otherwise("ok"))
    return staged.select(
        *[c for c in landing.columns],
        "dataset",
        "delivery_date",
        "feed",
        status.alias("status"),
        n_lines.cast("long").alias("n_lines"),
        "text",
    )


def validate_deliveries(landing: DataFrame) -> DataFrame:
    """One status per landing file; only ``ok`` files go on to ingestion."""
    return rate_files(landing).select("file_id", "path", "dataset", "delivery_date", "status", "n_lines")


def ok_files(landing: DataFrame) -> DataFrame:
    """The rated files with status ``ok``, text included."""
    return rate_files(landing).filter(F.col("status") == "ok")


def latest_arrivals(landing: DataFrame) -> DataFrame:
    """The latest arrival of each path (by ``arrived_at``, then ``file_id``): a redelivery
    replaces what came before under its name."""
    w = Window.partitionBy("path").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    return landing.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def unquote(field: Column) -> Column:
    """Removes the enclosing quotes of a quoted field (``""`` inside becomes ``"``)."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"', ""), r'"$', "")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """The fields of one record, quotes removed; an empty field is NULL."""
    quoted = F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0), lambda f: F.nullif(unquote(f), F.lit("")))
    # Most records have no quotes, and these are split many times faster without the pattern.
    plain = F.transform(F.split(record, ";"), lambda f: F.nullif(f, F.lit("")))
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(plain)


def header_names(record: Column) -> Column:
    """Header names as delivered (quotes removed, spaces kept); never NULL."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0), lambda f: unquote(f))


def split_records(rated: DataFrame) -> DataFrame:
    """One row per data record of each rated file: ``record_no`` (1-based), ``raw_record``,
    ``fields``, ``n_fields``, ``header`` (names), ``bronze_names`` and ``header_fields``.

    Blank lines are skipped; the first non-blank record is the header. Repeated records
    are kept.
    """
    recs = F.filter(F.regexp_extract_all(F.col("text"), F.lit(RECORD_PATTERN), 0), lambda r: ~r.rlike(BLANK_LINE))
    staged = rated.select(
        *[c for c in rated.columns if c not in ("text", "content")],
        F.get(recs, 0).alias("_header_record"),
        F.filter(recs, lambda r, i: i > 0).alias("_records"),
    )
    staged = staged.select("*", header_names(F.col("_header_record")).alias("header"))
    staged = staged.select("*", bronze_header(F.col("header")).alias("bronze_names"))  # once for each file
    exploded = staged.select(
        *[c for c in staged.columns if c not in ("_records", "_header_record")],
        F.posexplode("_records").alias("_pos", "raw_record"),
    )
    fields = split_fields(F.col("raw_record"))
    return exploded.select(
        *[c for c in exploded.columns if c not in ("_pos", "raw_record")],
        (F.col("_pos") + 1).cast("long").alias("record_no"),
        "raw_record",
        fields.alias("fields"),
        F.size(fields).alias("n_fields"),
        F.size("header").alias("header_fields"),
    )


def bronze_header(header: Column) -> Column:
    """Header names with the revenue column (bronze rule) renamed ``erloeswert_tsd_eur_raw``
    and repeated names made unique by keeping the first."""
    hit = bronze_revenue_header_col(header)
    pos = F.array_position(header, hit)
    renamed = F.transform(header, lambda h, i: F.when(pos == i + 1, F.lit(REVENUE_RAW_COLUMN)).otherwise(h))
    return renamed


def fields_map(header: Column, fields: Column) -> Column:
    """``map<header name, value>`` of a good record; a repeated header name keeps its first
    value, so the map never holds a key twice."""
    idx = F.sequence(F.lit(1), F.size(header))
    keep = F.filter(idx, lambda i: F.array_position(header, F.get(header, i - 1)) == i)
    first_ones = F.map_from_arrays(
        F.transform(keep, lambda i: F.get(header, i - 1)), F.transform(keep, lambda i: F.get(fields, i - 1))
    )
    # Spark may evaluate this before it drops malformed records, so lengths are compared too.
    plain = (F.size(F.array_distinct(header)) == F.size(header)) & (F.size(fields) == F.size(header))
    return F.when(plain, F.map_from_arrays(header, fields)).otherwise(first_ones)


def good_and_malformed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = records.filter(F.col("n_fields") == F.col("header_fields"))
    bad = records.filter(F.col("n_fields") != F.col("header_fields"))
    return good, bad


def bronze_rows(records: DataFrame) -> DataFrame:
    """Good records as bronze rows: ``ingestion_date`` (from the name), ``input_file``
    (the path) and ``fields``, a map from delivered header name to value."""
    good, _ = good_and_malformed(records)
    return good.select(
        "file_id",
        "feed",
        "dataset",
        F.col("delivery_date").alias("ingestion_date"),
        F.col("path").alias("input_file"),
        fields_map(F.col("bronze_names"), F.col("fields")).alias("fields"),
    )


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Malformed records with their raw text and lineage."""
    _, bad = good_and_malformed(records)
    return bad.select(
        "file_id",
        "feed",
        "dataset",
        F.col("delivery_date").alias("ingestion_date"),
        F.col("path").alias("input_file"),
        "raw_record",
        "n_fields",
        "header_fields",
    )


def delivery_row_counts(records: DataFrame, files: DataFrame) -> DataFrame:
    """Good and malformed record counts per file; a header-only file gives 0 and 0."""
    counts = records.groupBy("file_id").agg(
        F.count_if(F.col("n_fields") == F.col("header_fields")).alias("ok_rows"),
        F.count_if(F.col("n_fields") != F.col("header_fields")).alias("err_rows"),
    )
    j = files.select("file_id", "dataset", F.col("delivery_date").alias("ingestion_date")).join(counts, "file_id", "left")
    return j.select(
        "file_id",
        "dataset",
        "ingestion_date",
        F.coalesce("ok_rows", F.lit(0)).cast("long").alias("ok_rows"),
        F.coalesce("err_rows", F.lit(0)).cast("long").alias("err_rows"),
    )


def land_files(landing: DataFrame, root: str) -> DataFrame:
    """Writes each path's latest arrival under ``root``, from the executors, and returns
    ``file_id`` with the written ``location``. ``root`` must be a folder that every
    executor reaches, on a filesystem that ``pyarrow.fs`` knows; any other is refused.
    Lazy: run an action to write."""

    def write(batches):
        import pandas as pd

        from bookingflow.sources.files import new_file

        for pdf in batches:
            locations = []
            for path, content in zip(pdf["path"], pdf["content"]):
                inside = "/".join(p for p in path.split("://", 1)[-1].split("/") if p not in ("", ".", ".."))
                with new_file(root, inside) as file:
                    file.write(bytes(content))
                locations.append(f"{root}/{inside}")
            yield pd.DataFrame({"file_id": pdf["file_id"], "location": locations})

    return latest_arrivals(landing).select("file_id", "path", "content").mapInPandas(write, "file_id long, location string")


def local_form(path: Column) -> Column:
    """A path as one text, however many slashes follow ``file:``."""
    return F.regexp_replace(path, "^file:/+", "/")


def with_record_counts(rated: DataFrame) -> DataFrame:
    """Adds ``ok_rows`` and ``err_rows`` to rated files from array expressions on each
    file's text, without exploding records (usable inside a streaming aggregation)."""
    records = F.filter(F.regexp_extract_all("text", F.lit(RECORD_PATTERN), 0), lambda r: ~r.rlike(BLANK_LINE))
    n_fields = F.transform(F.col("_records"), lambda r: F.size(F.regexp_extract_all(r, F.lit(FIELD_PATTERN), 0)))
    staged = rated.select("*", records.alias("_records")).select("*", n_fields.alias("_n_fields"))
    # The header is one of the records that have as many fields as it. No lambda refers to it,
    # as Spark would split the whole text again for every record.
    err = F.size(F.array_remove("_n_fields", F.get("_n_fields", 0)))
    ok = F.size("_n_fields") - err - 1
    is_ok = F.col("status") == "ok"
    return staged.select(
        *[F.col(f"`{c}`") for c in rated.columns],
        F.when(is_ok, ok).otherwise(0).cast("long").alias("ok_rows"),
        F.when(is_ok, err).otherwise(0).cast("long").alias("err_rows"),
    )
