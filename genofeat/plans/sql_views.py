"""Shared DuckDB views for the plans' SQL queries.

The views reimplement the logic independently of the Spark code, so they share no constants with it.
"""

import re

_CALL_COLUMNS = "sample_key, contig, start_pos, end_pos, ref_bases, alt_bases, alt_num, first_allele, second_allele"

_FULLY_CALLED = "coalesce(len(list_filter(c.genotype, lambda g: g < 0)), 0) = 0"
_COHORT_CALL_FILTERS = {
    "panel": ("true", "true"),
    "volunteer": (
        _FULLY_CALLED,
        "c.allele1_variant_quality = 'VQHIGH' AND coalesce(c.allele2_variant_quality, 'VQHIGH') = 'VQHIGH'",
    ),
    "biobank": (
        _FULLY_CALLED,
        "coalesce(len(list_filter(c.filters, lambda f: f NOT IN ('PASS', '.'))), 0) = 0",
    ),
    "diversity": ("true", "regexp_full_match(c.fl, '[1-9]?')"),
}


def _call_alternate_pairs_sql(cohort: str) -> str:
    completeness_filter, quality_filter = _COHORT_CALL_FILTERS[cohort]
    return f"""
        SELECT '{cohort}' AS cohort, c.call_set_name AS sample_key, reference_name AS contig, start_pos, end_pos,
               reference_bases AS ref_bases, alternate_bases[alt_num] AS alt_bases, alt_num,
               c.genotype[1] AS first_allele, c.genotype[2] AS second_allele,
               coalesce(list_contains(c.genotype, alt_num), false) AS named,
               coalesce(len(c.genotype) = 2 AND c.genotype[1] >= 0 AND c.genotype[2] >= 0, false) AS diploid,
               {completeness_filter} AS complete, coalesce({quality_filter}, false) AS trusted
        FROM (SELECT *, generate_subscripts(alternate_bases, 1) AS alt_num
              FROM (SELECT * EXCLUDE (calls), unnest(calls) AS c FROM {cohort}_variants))"""


def _variant_words_sql(calls_source: str) -> str:
    return f"""
        SELECT *, coalesce(sample_key, 'None') AS sample_name,
               CASE WHEN regexp_full_match(contig, 'chr([1-9]|1[0-9]|2[0-2]|X|Y)') THEN contig[4:]
                    WHEN contig IN ('chrM', 'chrMT', 'M') THEN 'MT'
                    ELSE coalesce(contig, 'None') END AS normal_contig,
               'variants_' || normal_contig AS feature,
               regexp_full_match(normal_contig, '[1-9]|1[0-9]|2[0-2]') AS autosomal,
               concat_ws('_', normal_contig, start_pos, end_pos,
                         coalesce(ref_bases, 'None'), coalesce(alt_bases, 'None')) AS word,
               (first_allele IS NOT DISTINCT FROM alt_num)::int
                   + (second_allele IS NOT DISTINCT FROM alt_num)::int AS copies
        FROM {calls_source}"""


# Listed in dependency order: a view may only reference views defined above it.
VIEWS = {
    "ancestries": "SELECT unnest(range(5)) AS code, unnest(['AFR', 'AMR', 'EAS', 'EUR', 'SAS']) AS name",
    "autosomes": """
        SELECT 'variants_' || n AS feature, row_number() OVER (ORDER BY n::varchar) - 1 AS place
        FROM range(1, 23) AS numbers(n)""",
    "call_pairs": " UNION ALL ".join(
        map(_call_alternate_pairs_sql, _COHORT_CALL_FILTERS)
    ),
    "panel_pairs": _variant_words_sql("call_pairs WHERE cohort = 'panel'"),
    "cohort_calls": f"SELECT cohort, {_CALL_COLUMNS} FROM call_pairs WHERE named AND complete AND trusted",
    "cohort_spellings": _variant_words_sql("cohort_calls"),
    "cohort_words": "SELECT * FROM cohort_spellings WHERE copies > 0",
    "flat_spellings": _variant_words_sql("variant_calls"),
    "flat_words": "SELECT * FROM flat_spellings WHERE copies > 0",
    "metadata_rows": """
        SELECT 'panel' AS cohort, row_id, sample_id AS sample_key, population AS narrow,
               super_population AS broad, gender AS sex, NULL AS further FROM panel_samples
        UNION ALL SELECT 'volunteer', row_id, participant, race_ethnicity, race_ethnicity, sex_gender, NULL
                  FROM volunteer_samples
        UNION ALL SELECT 'biobank', row_id, catalog_id, description, race, gender, NULL FROM biobank_samples
        UNION ALL SELECT 'diversity', row_id, id_from_vcf, population, geo_region, sex, dna_source
                  FROM diversity_samples""",
    "coded_rows": """
        SELECT cohort, row_id, sample_key, coalesce(sample_key, 'None') AS sample_name,
               coalesce(list_position(string_split(
                   'ACB ASW BEB CDX CEU CHB CHS CLM ESN FIN GBR GIH GWD '
                   || 'IBS ITU JPT KHV LWK MSL MXL PEL PJL PUR STU TSI YRI', ' '), narrow), 0)::bigint - 1
                   AS population,
               coalesce(narrow, 'None') AS population_string,
               coalesce(list_position(['AFR', 'AMR', 'EAS', 'EUR', 'SAS', 'UNK'], broad), 0)::bigint - 1
                   AS super_population,
               coalesce(broad, 'None') AS super_population_string,
               CASE WHEN sex IN ('male', 'Male', 'm', 'M') THEN 0
                    WHEN sex IN ('female', 'Female', 'f', 'F') THEN 1 ELSE -1 END::bigint AS gender,
               coalesce(sex, 'None') AS gender_string
        FROM metadata_rows""",
    "sample_labels": """
        SELECT * EXCLUDE (row_id, sample_key) FROM coded_rows
        QUALIFY row_id = max(row_id) OVER (PARTITION BY cohort, sample_name)""",
    "current_metadata": """
        SELECT * FROM metadata_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY cohort, sample_key)""",
    "remapped_labels": """
        SELECT sample_name, population, population_string, code AS super_population,
               name AS super_population_string, gender, gender_string
        FROM coded_rows JOIN ancestries ON code + 1 =
            list_position(['Africa', 'America', 'EastAsia', 'WestEurasia', 'SouthAsia'], super_population_string)
        WHERE cohort = 'diversity' AND sample_key IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY sample_name)""",
    "panel_members": """
        SELECT DISTINCT sample_key FROM cohort_calls WHERE cohort = 'panel' AND sample_key IS NOT NULL""",
    "panel_doses": """
        SELECT sample_key, word, max(copies) AS dose FROM cohort_words
        WHERE cohort = 'panel' AND autosomal GROUP BY ALL""",
    "ancestry_members": """
        SELECT sample_key, broad AS super_population, count(*) OVER (PARTITION BY broad) AS n_members
        FROM panel_members JOIN current_metadata USING (sample_key)
        WHERE cohort = 'panel' AND broad IN (SELECT name FROM ancestries)""",
    "ancestry_frequencies": """
        SELECT word, super_population, n_members, count(*) AS carriers, sum(dose)::bigint AS allele_count,
               allele_count / (2 * n_members) AS frequency
        FROM panel_doses JOIN ancestry_members USING (sample_key) GROUP BY word, super_population, n_members""",
    "stored_ids": """
        SELECT * FROM (
            SELECT record_id, cohort, entry.feature AS feature, unnest(entry.word_ids) AS word_id
            FROM (SELECT record_id, cohort, unnest(features) AS entry FROM stored_examples))
        WHERE word_id IS NOT NULL""",
    "weight_cells": """
        SELECT layer, feature, row_num, generate_subscripts(weights, 1) - 1 AS col, unnest(weights) AS weight
        FROM model_weights""",
    "components": """
        SELECT record_id, feature, col AS component, sum(weight / sqrt(bag_size)) AS value
        FROM (SELECT *, count(*) OVER (PARTITION BY record_id, feature) AS bag_size,
                     (word_id % 200 + 200) % 200 AS row_num FROM stored_ids)
        JOIN weight_cells USING (feature, row_num) JOIN autosomes USING (feature)
        WHERE layer = 'embedding' AND col < 16 GROUP BY ALL""",
    "hidden_values": """
        SELECT record_id, col AS unit, greatest(sum(term), 0) AS value FROM (
            SELECT record_id, col, value * weight AS term FROM components JOIN weight_cells USING (feature)
            WHERE layer = 'hidden' AND row_num = component
            UNION ALL
            SELECT record_id, col, weight FROM (SELECT record_id, 'hidden_bias' AS layer FROM stored_examples)
            JOIN weight_cells USING (layer))
        WHERE col < 20 GROUP BY record_id, col""",
    "logit_values": """
        SELECT record_id, col AS code, sum(term) AS logit FROM (
            SELECT record_id, col, value * weight AS term FROM hidden_values JOIN weight_cells ON row_num = unit
            WHERE layer = 'logits'
            UNION ALL
            SELECT record_id, col, coalesce(weight, 0)
            FROM (SELECT record_id, 'logits_bias' AS layer, unnest(range(5)) AS col FROM stored_examples)
            LEFT JOIN weight_cells USING (layer, col))
        WHERE col < 5 GROUP BY ALL""",
    "scored_records": """
        SELECT record_id, cohort, shard, sample_name, super_population,
               list_transform(odds, lambda o: o / list_sum(odds)) AS probabilities,
               (list_position(odds, list_max(odds)) - 1)::int AS predicted
        FROM (SELECT record_id, list(exp(logit - top) ORDER BY code) AS odds
              FROM (SELECT *, max(logit) OVER (PARTITION BY record_id) AS top FROM logit_values) GROUP BY ALL)
        JOIN stored_examples USING (record_id)""",
    "parsed_lines": """
        SELECT line_id, job_name, written_at,
               coalesce(json_type(document, '$.key') = 'VARCHAR'
                        AND len(list_filter(json_type(document, '$.probabilities[*]'),
                                            lambda kind: kind IN ('DOUBLE', 'BIGINT', 'UBIGINT'))) = 5
                        AND len(numbers) = 5 AND list_min(numbers) >= 0 AND list_max(numbers) <= 1, false)
                   AS is_valid,
               if(is_valid, json_extract_string(document, '$.key'), NULL) AS sample_name,
               if(is_valid, numbers, NULL) AS probabilities,
               if(is_valid, ['AFR', 'AMR', 'EAS', 'EUR', 'SAS'][list_position(numbers, list_max(numbers))], NULL)
                   AS predicted
        FROM (SELECT *, if(json_valid(json_line), json_line, NULL) AS document,
                     try_cast(json_extract(document, '$.probabilities') AS double[]) AS numbers
              FROM prediction_lines)""",
    "current_lines": """
        SELECT * FROM parsed_lines WHERE is_valid
        QUALIFY line_id = max(line_id) OVER (PARTITION BY job_name, sample_name)""",
}


def with_view_ctes(query: str) -> str:
    """Make ``query`` self-contained by prepending the views it depends on as CTEs."""
    ctes = []
    for name, view_sql in reversed(VIEWS.items()):
        if re.search(rf"(FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({view_sql})")
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})"
