"""Landed JSON documents: company-facts filings and macro series.

Documents arrive as rows of a `landed_files` table (`path`, `body`,
`landed_at`); a path can be landed again later with a new body.  Bodies are
parsed with declared schemas (concepts and units are map keys, never inferred
struct fields), then flattened with generators, all inside the JVM.

Number text: the number of a `val` is quoted before parsing, so its text stays
exactly as written (`1.50`, `12345678.25`, `-1.5e3`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPANY_FACTS_PREFIX = "companyfacts/"
SERIES_PREFIX = "series/"

# A `val` field and its unquoted number, whole and as JSON writes it.
NUMBER_VALUE = r'("val"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'

# Spark reads single quotes and NaN by default, JSON has neither.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A field of the object put behind a body to tell where it ends.
END_MARK = "_end_of_document"

OBSERVATION_FIELDS = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("val", T.StringType()),
        T.StructField("accn", T.StringType()),
        T.StructField("fy", T.StringType()),
        T.StructField("fp", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
        T.StructField("frame", T.StringType()),
    ]
)

# facts -> taxonomy -> concept -> {units: unit -> [observation]}
COMPANY_FACTS_SCHEMA = T.StructType(
    [
        T.StructField(
            "facts",
            T.MapType(
                T.StringType(),
                T.MapType(
                    T.StringType(),
                    T.StructType(
                        [
                            T.StructField(
                                "units", T.MapType(T.StringType(), T.ArrayType(OBSERVATION_FIELDS))
                            ),
                        ]
                    ),
                ),
            ),
        ),
    ]
)

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("realtime_start", T.StringType()),
        T.StructField("realtime_end", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField(
            "observations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("realtime_start", T.StringType()),
                        T.StructField("realtime_end", T.StringType()),
                        T.StructField("date", T.StringType()),
                        T.StructField("value", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

FLAT_FACT_COLUMNS = ("start", "end", "val", "fy", "fp", "form", "filed", "frame")


def latest_documents(landed: DataFrame, prefix: str) -> DataFrame:
    """The current version of each document under `prefix`: the latest
    `landed_at` per path, the greater body on a tie.

    The top-1 filter is planned as a window group limit, so each map task
    forwards at most one body per path to the shuffle.
    """
    w = Window.partitionBy("path").orderBy(F.col("landed_at").desc_nulls_last(), F.col("body").desc_nulls_last())
    return (
        landed.where(F.col("path").startswith(prefix))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def parse_json(body: Column, schema: T.StructType) -> Column:
    """The fields in `schema` of a text that is exactly one JSON object, else NULL.

    The text is read as the first of two elements of an array, the second being
    a mark: text after the object, a bracket too many or a second object then
    spoil the array, or the mark isn't its second element."""
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField(END_MARK, T.BooleanType())]))
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{END_MARK}":true}}]')), marked, STRICT_JSON)
    document = F.struct(*(F.get(parsed, F.lit(0))[f.name].alias(f.name) for f in schema.fields))
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.get(parsed, F.lit(1))[END_MARK], document)


def parse_documents(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse `body` into a `doc` struct, NULL unless the body is exactly one
    valid JSON document."""
    return docs.withColumn("doc", parse_json(F.regexp_replace("body", NUMBER_VALUE, '$1"$2"'), schema))


def unparseable_documents(parsed: DataFrame) -> DataFrame:
    """Documents whose body did not parse, with their path, for quarantine."""
    return parsed.where(F.col("doc").isNull()).select("path", "landed_at", "body")


def parsed_company_facts(landed: DataFrame) -> DataFrame:
    """Current company-facts documents, parsed; a parsed document drops its body."""
    parsed = parse_documents(latest_documents(landed, COMPANY_FACTS_PREFIX), COMPANY_FACTS_SCHEMA)
    return parsed.select("path", "landed_at", F.when(F.col("doc").isNull(), F.col("body")).alias("body"), "doc")


def cik_from_path(path: str = "path"):
    """The 10-digit filer number in a `CIK##########.json` file name."""
    return F.regexp_extract(F.col(path), r"CIK(\d{10})\.json$", 1)


def series_id_from_path(path: str = "path"):
    """A series document's id: its file name without `.json`."""
    return F.regexp_extract(F.col(path), r"([^/]+)\.json$", 1)


def _explode_parsed(parsed: DataFrame, column: str, *names: str, keep=("path",)) -> DataFrame:
    """Explode a collection of the parsed document.

    An outer generator is used and its padding row (NULL position) dropped:
    an inner generator would make the optimizer add a non-empty test on the
    collection below the projection, parsing every body a second time."""
    return (
        parsed.select(*keep, F.posexplode_outer(column).alias("_pos", *names))
        .where(F.col("_pos").isNotNull())
        .drop("_pos")
    )


def flatten_facts(parsed: DataFrame, taxonomy: str | None = None) -> DataFrame:
    """One row per observation of every taxonomy (or only `taxonomy`),
    concept and unit: cik, taxonomy, concept, unit and the observation fields.
    Empty maps and arrays, and unparseable bodies, give no rows."""
    by_taxonomy = _explode_parsed(parsed, "doc.facts", "taxonomy", "concepts").select(
        cik_from_path().alias("cik"), "taxonomy", "concepts"
    )
    if taxonomy is not None:
        by_taxonomy = by_taxonomy.where(F.col("taxonomy") == taxonomy)
    return (
        by_taxonomy.select("cik", "taxonomy", F.explode("concepts").alias("concept", "element"))
        .select("cik", "taxonomy", "concept", F.explode("element.units").alias("unit", "observations"))
        .select("cik", "taxonomy", "concept", "unit", F.inline("observations"))
        .withColumn("fy", F.col("fy").try_cast("int"))
    )


def flatten_company_facts(landed: DataFrame, taxonomy: str = "us-gaap") -> DataFrame:
    """Current company-facts documents flattened to one row per observation of
    `taxonomy`, every concept and unit kept."""
    return company_fact_rows(parsed_company_facts(landed), taxonomy)


def company_fact_rows(parsed: DataFrame, taxonomy: str = "us-gaap") -> DataFrame:
    """The observations of parsed company-facts documents, without their taxonomy."""
    return flatten_facts(parsed, taxonomy).select("cik", "concept", "unit", *FLAT_FACT_COLUMNS)


def flatten_series_observations(landed: DataFrame) -> DataFrame:
    """Current series documents flattened to one row per observation, with
    date and value kept as text (`.` included)."""
    parsed = parse_documents(latest_documents(landed, SERIES_PREFIX), SERIES_SCHEMA)
    return _explode_parsed(parsed, "doc.observations", "observation").select(
        series_id_from_path().alias("series_id"),
        F.col("observation.date").alias("date"),
        F.col("observation.value").alias("value"),
    )


def scan_landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents read straight from a folder of `*.json` files (such
    as `<folder>/companyfacts/CIK0000000001.json`), in the `landed_files`
    shape: path (the last two path components), body and landed_at (the
    file's modification time).

    Each file is one row, read whole: a multi-line JSON file is not
    splittable, so parallelism comes from having one file per document.
    Spark skips files without content."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    return files.select(
        relative_path(F.col("_metadata.file_path")).alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def relative_path(uri: Column) -> Column:
    """The last two components of a file's URI, decoded."""
    return F.url_decode(F.replace(F.regexp_extract(uri, r"([^/]+/[^/]+)$", 1), F.lit("+"), F.lit("%2B")))


# What is counted of a document, its observations kept as text.
COUNTED_SCHEMA = T.StructType(
    [
        T.StructField(
            "facts",
            T.MapType(
                T.StringType(),
                T.MapType(
                    T.StringType(),
                    T.StructType([T.StructField("units", T.MapType(T.StringType(), T.ArrayType(T.StringType())))]),
                ),
            ),
        ),
        T.StructField("observations", T.ArrayType(T.StringType())),
    ]
)


def fact_count(facts: Column) -> Column:
    """Elements in all arrays `facts[taxonomy][concept].units[unit]`."""
    def values(maps: Column) -> Column:
        return F.flatten(F.transform(F.array_compact(maps), lambda m: F.map_values(m)))

    concepts = values(F.map_values(facts))
    arrays = values(F.transform(concepts, lambda concept: concept["units"]))
    return F.aggregate(F.array_compact(arrays), F.lit(0).cast("bigint"), lambda total, a: total + F.size(a))


def landed_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """What a folder of downloads holds, one row per company-facts or series file.

    `readable` is false for a truncated file and for anything but one JSON
    object with white space around it; `observations` counts what a readable
    file lists, repeats included.  Files without content, which a scan skips,
    are taken from the listing of the folder."""
    files = scan_landed_folder(spark, folder)
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string")
    paths = listed.select(relative_path(F.col("uri")).alias("path"))
    named = files.select("path", "body").unionByName(
        paths.join(files.select("path"), "path", "left_anti").select("path", F.lit("").alias("body"))
    )
    source = F.regexp_extract("path", r"^(companyfacts(?=/CIK\d{10}\.json$)|series(?=/))", 1)
    # The parsed document is a generated row, so that it is computed once.
    parsed = named.select("path", source.alias("source"), F.explode(F.array(parse_json(F.col("body"), COUNTED_SCHEMA))).alias("doc"))
    is_series = F.col("source") == F.lit("series")
    return parsed.where(F.col("source") != F.lit("")).select(
        "path",
        "source",
        F.when(is_series, series_id_from_path()).otherwise(cik_from_path()).alias("source_id"),
        F.col("doc").isNotNull().alias("readable"),
        F.coalesce(
            F.when(is_series, F.array_size("doc.observations")).otherwise(fact_count(F.col("doc.facts"))), F.lit(0)
        ).cast("bigint").alias("observations"),
    )
