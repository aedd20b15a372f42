"""Parse VCF lines into the nested sites schema using only column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from genofeat import schemas
from genofeat.operators.relational import broadcast_if_small, lookup_join

# Indices of the fixed VCF fields, which are followed by the sample fields.
CHROM, POS, ID, REF, ALT, QUAL, FILTER, INFO, FORMAT, FIRST_SAMPLE = range(10)
HEADER_START, MISSING = "#CHROM", "."


def parse_vcf(lines: DataFrame) -> DataFrame:
    """Parse each data line (``line_id``, ``file_id``, ``vcf_line``) into a site with an ``is_sound`` validity flag.

    Sample names come from each file's first ``#CHROM`` line. A line is invalid if that header is missing, if its
    field count is below eight or differs from the header's, or if its position, ``END`` or a genotype allele is
    not numeric. Only invalid lines retain their raw text. Every call inherits the line's filters.
    """
    lines = lines.withColumn("text", regexp_replace("vcf_line", r"\r\z", ""))
    text, fields = col("text"), col("fields")
    headers = lines.filter(col("vcf_line").startswith(HEADER_START)).groupBy("file_id")
    headers = broadcast_if_small(headers.agg(min_by("text", "line_id").alias("header")))
    headers = headers.withColumn("header", split("header", "\t"))
    data_lines = lookup_join(
        lines.filter((text != "") & ~text.startswith("#")), headers, ["file_id"], "left"
    )

    data_lines = data_lines.withColumn("fields", split(text, "\t")).withColumns(
        {
            "start_pos": _parse_long(get(fields, POS)) - 1,
            "end_entry": regexp_extract(get(fields, INFO), "(?:^|;)(END=[^;]*)", 1),
            "filters": split(get(fields, FILTER), ";"),
            "genotype_place": (
                array_position(split(get(fields, FORMAT), ":"), "GT") - 1
            ).cast("int"),
        }
    )
    alternates = get(fields, ALT)
    info_end = _parse_long(substr("end_entry", lit(len("END=") + 1)))
    ref_end = col("start_pos") + length(get(fields, REF))
    sites = data_lines.withColumns(
        {
            "reference_name": get(fields, CHROM),
            "end_pos": when(col("end_entry") == "", ref_end).otherwise(info_end),
            "reference_bases": get(fields, REF),
            "alternate_bases": when(alternates == MISSING, array()).otherwise(
                split(alternates, ",")
            ),
            "calls": zip_with(
                _slice_sample_fields("header"),
                _slice_sample_fields("fields"),
                _parse_call,
            ),
        }
    )

    # No allele is ever -2, so array_contains returns null if and only if an allele is null.
    null_checks = [
        col("start_pos"),
        col("end_pos"),
        array_contains(flatten("calls.genotype"), -2),
    ]
    is_valid = (size(fields) > INFO) & size(fields).eqNullSafe(size("header"))
    for value in null_checks:
        is_valid &= value.isNotNull()
    validated = sites.withColumn("is_sound", is_valid)
    site_cols = (
        when(col("is_sound"), col(name)).alias(name)
        for name in schemas.build_sites_schema().names
    )
    invalid_line = when(~col("is_sound"), col("vcf_line")).alias("vcf_line")
    return validated.select("line_id", "file_id", *site_cols, "is_sound", invalid_line)


def _slice_sample_fields(fields_col: str) -> Column:
    return F.slice(fields_col, FIRST_SAMPLE + 1, greatest(size(fields_col), lit(0)))


def _parse_call(name: Column, sample: Column) -> Column:
    alleles = split(
        replace(get(split(sample, ":"), "genotype_place"), lit("|"), lit("/")), "/"
    )
    genotype = transform(
        alleles,
        lambda allele: when(allele == MISSING, -1).otherwise(_parse_long(allele)),
    )
    return struct(
        name.alias("call_set_name"),
        coalesce(genotype, array()).alias("genotype"),
        "filters",
    )


def _parse_long(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a long, returning null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))
