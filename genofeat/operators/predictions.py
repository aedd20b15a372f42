"""Parse the output lines of scoring jobs and build reports from them."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    from_json,
    get,
    inline,
    lit,
    nullif,
    schema_of_variant,
    size,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from genofeat.functions.labels import ANCESTRIES, encode_label
from genofeat.functions.probabilities import (
    class_name,
    split_into_class_columns,
    argmax_class,
)
from genofeat.operators.relational import latest_per_key, lookup_join, with_row_number

LINE_SCHEMA = "array<struct<key: variant, probabilities: array<double>, _end: bigint>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CONFIDENCE_THRESHOLD = 0.5


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` and, for valid lines, ``sample_name``, ``probabilities`` and the ``predicted`` class name.

    A valid ``json_line`` is exactly one object with a string ``key`` and one probability per class.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the line in an
    # array whose second element is a sentinel holding the line's hash, which the line cannot forge.
    sentinel = xxhash64("json_line")
    wrapped = concat(
        lit("["), "json_line", lit(',{"_end":'), sentinel.cast("string"), lit("}]")
    )
    parsed = lines.withColumn(
        "_values", from_json(wrapped, LINE_SCHEMA, STRICT_JSON_OPTIONS)
    )

    key, probabilities = (
        get("_values", 0)[field] for field in ("key", "probabilities")
    )
    is_valid = (
        (size("_values") == 2)
        & (get("_values", 1)["_end"] == sentinel)
        & (schema_of_variant(key) == "STRING")
        & (size(probabilities) == len(ANCESTRIES))
        & forall(probabilities, lambda value: value.between(0, 1))
    )
    validated = parsed.withColumn("is_valid", coalesce(is_valid, lit(False)))
    fields = {
        "sample_name": key.cast("string"),
        "probabilities": probabilities,
        "predicted": class_name(argmax_class(probabilities)),
    }
    fields_if_valid = {
        name: when(col("is_valid"), value) for name, value in fields.items()
    }
    return validated.withColumns(fields_if_valid).drop("_values")


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and return only the valid ones."""
    # Avoid a filter: predicate pushdown would re-parse each line for every reference to the parsed value.
    parsed = parse_lines(lines).drop("json_line")
    return parsed.select(
        inline(when(col("is_valid"), array(struct(*parsed.drop("is_valid").columns))))
    )


def current_lines(valid_lines: DataFrame) -> DataFrame:
    """Return the latest line for each job and sample."""
    return latest_per_key(valid_lines, ["job_name", "sample_name"], ["line_id"])


def with_is_current(parsed: DataFrame) -> DataFrame:
    """Add ``is_current``, which flags the valid lines that :func:`current_lines` keeps."""
    latest_ids = (
        parsed.filter("is_valid")
        .groupBy("job_name", "sample_name")
        .agg(F.max("line_id").alias("line_id"))
    )
    flagged = parsed.join(
        latest_ids.select("line_id", lit(True).alias("is_current")), "line_id", "left"
    )
    return flagged.fillna(False, "is_current")


def attach_true_labels(
    lines: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each sample's true ancestry to the parsed lines as ``label``, and encode ``predicted`` as a class code."""
    true_labels = labels.select("sample_name", col("super_population").alias("label"))
    joined = lookup_join(lines, true_labels, ["sample_name"], how)
    return joined.withColumn("predicted", encode_label(col("predicted"), ANCESTRIES))


def join_sample_attributes(
    predictions: DataFrame,
    attributes: DataFrame,
    name_column: str,
    order_by: Sequence[str],
    classes: Sequence[str] = ANCESTRIES,
) -> DataFrame:
    """Join predictions, with one probability column per class, to sample attributes, then sort and number the rows."""
    wide = predictions.select(
        "*", *split_into_class_columns(col("probabilities"), classes)
    ).drop("probabilities")
    keyed = attributes.withColumn("sample_name", col(name_column))
    joined = lookup_join(wide, keyed, ["sample_name"]).select(
        *wide.columns, *keyed.drop("sample_name").columns
    )
    return with_row_number(joined, order_by, "sort_position", first=1)


def compute_job_agreement(latest_lines: DataFrame) -> DataFrame:
    """Compute the agreement between each pair of jobs on the samples that both scored.

    A sample has one current line per job, so the self-join fan-out is bounded by the number of jobs.
    """
    prediction = struct("job_name", "predicted", "probabilities")
    a, b = (latest_lines.select("sample_name", prediction.alias(side)) for side in "ab")
    diffs = (
        F.abs(col("a.probabilities")[code] - col("b.probabilities")[code])
        for code in range(len(ANCESTRIES))
    )
    pairs = a.join(b, "sample_name").filter(col("a.job_name") < col("b.job_name"))
    distance = sum(diffs) / 2
    return pairs.groupBy(
        col("a.job_name").alias("job_a"), col("b.job_name").alias("job_b")
    ).agg(
        count("*").alias("shared_samples"),
        count_if(col("a.predicted") == col("b.predicted")).alias("same_class"),
        avg(distance).alias("mean_distance"),
        F.max(distance).alias("max_distance"),
    )


def summarize_ancestry_by_population(
    latest_lines: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute mean probabilities per job, region and population. ``samples`` must have one row per sample."""
    populations = samples.withColumnsRenamed(
        {"sample_key": "sample_name", "super_population": "geo_region"}
    )
    probabilities = col("probabilities")
    class_counts = array(*(count_if(col("predicted") == name) for name in ANCESTRIES))
    by_population = latest_lines.join(populations, "sample_name").groupBy(
        "job_name", "geo_region", "population"
    )
    return by_population.agg(
        count("*").alias("n_samples"),
        *(
            avg(probabilities[code]).alias(name.lower())
            for code, name in enumerate(ANCESTRIES)
        ),
        class_name(argmax_class(class_counts)).alias("commonest"),
        count_if(array_max(probabilities) < CONFIDENCE_THRESHOLD).alias(
            "uncertain_samples"
        ),
    )


def compare_self_reported_ancestry(
    valid_lines: DataFrame, samples: DataFrame
) -> DataFrame:
    """Cross-tabulate self-reported ancestry and the latest predictions. ``samples`` must have one row per sample."""
    normalized = translate(
        trim("super_population"), string.ascii_uppercase, string.ascii_lowercase
    )
    answers = samples.select(
        col("sample_key").alias("sample_name"),
        nullif(normalized, lit("")).alias("answer"),
    )
    counts = (
        latest_per_key(valid_lines, ["sample_name"], ["line_id"])
        .join(answers, "sample_name")
        .groupBy("answer", "predicted")
        .agg(
            count("*").alias("n_samples"),
            avg(array_max("probabilities")).alias("mean_confidence"),
        )
    )
    share = col("n_samples") / F.sum("n_samples").over(Window.partitionBy("answer"))
    return counts.select(
        "answer",
        "predicted",
        "n_samples",
        share.alias("share_of_answer"),
        "mean_confidence",
    )
