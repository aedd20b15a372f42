"""Builders for small test tables. All individuals, genotypes and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from genofeat import schemas

SAMPLE_NAMES = [f"S{i}" for i in range(14)] + [
    None,
    "None",
    "",
    "s1",
    " S2",
    "Sé",
    "S\U0001d11e",
    "S￿",
]
CONTIGS = [
    "1",
    "chr1",
    "2",
    "chr2",
    "22",
    "X",
    "chrX",
    "Y",
    "chrY",
    "M",
    "MT",
    "chrM",
    "chrMT",
    "chr23",
    "",
    None,
]
BASES = [
    "A",
    "C",
    "G",
    "T",
    "A",
    "G",
    "a",
    "N",
    "",
    None,
    "<DEL>",
    "A_C",
    "G_het",
    "ACGT" * 40,
]
GENOTYPES = [[0, 1], [1, 1], [1, 0], [0, 1], [1, 1], [1, 2], [2, 2], [0, 0]]
GENOTYPES += [[1], [-1, 1], [None, 1], [0, 0, 1], [], None]
FEATURES = [
    f"variants_{suffix}" for suffix in (1, 1, 2, 10, 17, 20, 22, "X", "Y", "2_5")
] + ["other", None]
WORD_IDS = [
    0,
    1,
    -1,
    127,
    128,
    199,
    200,
    50_000,
    50_001,
    2**63 - 1,
    -(2**63),
    123_456_789_012,
    None,
]
COHORTS = ["panel", "panel", "diversity", "other"]
BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=UTC)


def call(
    sample_key="sample1",
    contig="chr9",
    start_pos=3_500_000,
    alleles=(0, 1),
    **overrides,
) -> dict:
    """Build a flat variant call, by default a T-to-G substitution."""
    return {
        "sample_key": sample_key,
        "contig": contig,
        "start_pos": start_pos,
        "end_pos": start_pos + 1,
        "ref_bases": "T",
        "alt_bases": "G",
        "alt_num": 1,
        "first_allele": alleles[0],
        "second_allele": alleles[1],
        "run_id": 1,
        "called_at": BASE_TIMESTAMP,
        "loaded_at": BASE_TIMESTAMP,
    } | overrides


def record(
    record_id: int, bags: dict[str, list[int]], label: int = 0, **overrides
) -> dict:
    """Build a stored panel record with all three label codes set to ``label``."""
    return {
        "record_id": record_id,
        "cohort": "panel",
        "shard": record_id % 10,
        "sample_name": f"S{record_id}",
        **{
            name: str(label) if name.endswith("_string") else label
            for name in schemas.LABELS_SCHEMA.names
        },
        "features": [
            {"feature": feature, "word_ids": ids} for feature, ids in bags.items()
        ],
    } | overrides


def make_separable_records(
    n_records: int, n_classes: int = 3, features=("variants_1", "variants_2")
) -> list[dict]:
    """Generate records whose word ids come from a mostly disjoint range for each class."""
    rng = random.Random(7)
    return [
        record(
            record_id,
            {
                feature: [
                    20 * (record_id % n_classes) + offset
                    for offset in rng.sample(range(24), 12)
                ]
                for feature in features
            },
            record_id % n_classes,
        )
        for record_id in range(n_records)
    ]


def make_separable_tables() -> dict[str, list[dict]]:
    """Generate two cohorts with two easily separable classes, plus unlabeled edge-case records."""
    records = make_separable_records(
        80, n_classes=2, features=("variants_1", "variants_X")
    )
    panel = records[:60]
    validation = [row | {"cohort": "diversity"} for row in records[60:]]
    edge_cases = [
        record(1_000 + i, {}, -1, features=row["features"])
        for i, row in enumerate(make_edge_case_tables()["stored_examples"][:20])
    ]
    samples = [
        {"row_id": row["record_id"], "id_from_vcf": row["sample_name"]}
        | {"geo_region": ("Africa", "America")[row["super_population"]]}
        for row in validation
    ]
    return {
        "stored_examples": panel + validation + edge_cases,
        "diversity_samples": samples,
    }


def frame(spark, rows: list[dict], schema):
    """Create a DataFrame from ``rows``, dropping fields that are not in the schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path, rows: list[dict], schema) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_data_dir(data_dir, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables by randomly sampling boundary and edge-case values."""
    generator = _RandomTableGenerator(seed)
    tables = {
        name: generator.sites()
        for name in schemas.TABLE_SCHEMAS
        if name.endswith("_variants")
    }
    tables |= {
        name: generator.samples(name)
        for name in schemas.TABLE_SCHEMAS
        if name.endswith("_samples")
    }
    return tables | {
        "variant_calls": generator.flat_calls(),
        "stored_examples": generator.records(),
        "prediction_lines": generator.lines(),
        "model_weights": generator.weights(),
        "vcf_lines": generator.vcf_lines(),
        "diversity_samples": [
            row
            | {
                "dna_source": generator.choice(
                    ["blood", "blood", "saliva", "cell line", "Blood", None]
                )
            }
            for row in tables["diversity_samples"]
        ],
    }


class _RandomTableGenerator(random.Random):
    def some(self, factory, max_size: int) -> list | None:
        return (
            None
            if self.random() < 0.05
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def variant(self) -> tuple:
        """Return a random variant, biased toward a few common ones so that samples and cohorts overlap."""
        if self.random() < 0.6:
            return self.choice(CONTIGS[:9]), 5, 6, "A", self.choice("GC")
        start = self.choice([-1, 0, 99_999, 100_000, 3_500_000])
        return (
            self.choice(CONTIGS),
            start,
            start + self.randint(0, 1),
            self.choice(BASES),
            self.choice(BASES),
        )

    def nested_call(self) -> dict | None:
        qualities = ["VQHIGH"] * 8 + ["VQLOW", "vqhigh", "", None]
        fields = {
            "call_set_name": self.choice(SAMPLE_NAMES),
            "genotype": self.choice(GENOTYPES),
            "allele1_variant_quality": self.choice(qualities),
            "allele2_variant_quality": self.choice(qualities),
            "filters": self.choice(
                [["PASS"], ["."], [], None, [None], ["LowQual", "PASS"], ["pass"], [""]]
            ),
            "fl": self.choice(["", "1", "5", "9", "9", "0", "10", " 5", "N", None]),
        }
        return fields if self.random() > 0.03 else None

    def sites(self) -> list[dict]:
        rows = []
        for _ in range(150):
            contig, start, end, ref, alt = self.variant()
            alternates = self.choice(
                [[alt], [alt], [alt, self.choice(BASES)], [alt, alt], [], None]
            )
            values = (
                contig,
                start,
                end,
                ref,
                alternates,
                self.some(self.nested_call, 10),
            )
            rows.append(
                dict(zip(schemas.build_sites_schema().names, values, strict=True))
            )
        return rows + rows[:10]

    def samples(self, table_name: str) -> list[dict]:
        ancestries = [
            "AFR",
            "AMR",
            "EAS",
            "EUR",
            "SAS",
            "AFR",
            "EUR",
            "UNK",
            "eur",
            None,
        ]
        choices = {
            "population": [
                "ACB",
                "CEU",
                "YRI",
                "JPT",
                "CEU",
                "ceu",
                "Ünknown",
                "",
                None,
            ],
            "super_population": ancestries,
            "geo_region": [
                "Africa",
                "America",
                "EastAsia",
                "WestEurasia",
                "SouthAsia",
                "Oceania",
                "africa",
                None,
            ],
            "race_ethnicity": [
                "White",
                " white ",
                "ÉAST",
                "Asian, White",
                "\tWhite",
                "  ",
                "EUR",
                None,
            ],
        }
        genders = [
            "male",
            "Male",
            "m",
            "M",
            "female",
            "Female",
            "f",
            "F",
            "MALE",
            "None",
            "line\nbreak",
            None,
        ]
        _, name_column, *columns = schemas.TABLE_SCHEMAS[table_name].names
        return [
            {
                "row_id": row_id,
                name_column: self.choice([*SAMPLE_NAMES[2:], "never called"]),
            }
            | {column: self.choice(choices.get(column, genders)) for column in columns}
            for row_id in self.sample(range(-5, 100), 40)
        ]

    def flat_calls(self) -> list[dict]:
        rows = []
        for _ in range(600):
            contig, start, end, ref, alt = self.variant()
            called_at = BASE_TIMESTAMP + timedelta(minutes=30 * self.randint(0, 8))
            delay = self.choice(
                [
                    timedelta(0),
                    timedelta(hours=1),
                    timedelta(hours=1, microseconds=1),
                    timedelta(3),
                ]
            )
            alleles = [self.choice([0, 1, 1, 1, 2, -1, None]) for _ in range(2)]
            rows.append(
                call(
                    self.choice(SAMPLE_NAMES + ["control"] * 11),
                    contig,
                    start,
                    alleles,
                    end_pos=end,
                    ref_bases=ref,
                )
                | {
                    "alt_bases": alt,
                    "alt_num": self.choice([1, 1, 1, 1, 2, 0, -1]),
                    "run_id": self.randint(1, 4),
                }
                | {
                    "called_at": called_at if self.random() > 0.1 else None,
                    "loaded_at": called_at + delay,
                }
            )
        return rows + rows[:40] + [call("failed", alleles=(0, 0))]

    def records(self) -> list[dict]:
        def make_feature_entry() -> dict | None:
            ids = self.some(lambda: self.choice([*WORD_IDS, self.getrandbits(63)]), 6)
            return (
                {"feature": self.choice(FEATURES), "word_ids": ids}
                if self.random() > 0.05
                else None
            )

        rows = [
            record(3 * i - 10, {}, self.randint(-1, 5), cohort=self.choice(COHORTS))
            | {
                "shard": self.choice([0, 7, 8, 9, 18, 80, -9]),
                "sample_name": self.choice(SAMPLE_NAMES) or "",
            }
            | {"features": self.some(make_feature_entry, 8) or []}
            for i in range(110)
        ]
        return rows + [rows[i % 3] | {"record_id": 1_000 + i} for i in range(24)]

    def lines(self) -> list[dict]:
        def make_json_line() -> str:
            probabilities = self.choice(
                [[0.2] * 5, [0, 0, 1, 0, 0], *([self.random() for _ in range(5)],) * 8]
            )
            fields = {"probabilities": probabilities, "key": self.choice(SAMPLE_NAMES)}
            valid_json = json.dumps(fields, ensure_ascii=self.random() < 0.5)
            mutations = [
                {"key": 7},
                {"probabilities": [0.5] * 4},
                {"probabilities": [2, 0, 0, 0, 0]},
            ]
            mutations += [
                {"probabilities": ["0.1"] * 5},
                {"probabilities": [None, 0, 0, 0, 1]},
                {"more": {"key": 1}},
            ]
            malformed = [
                valid_json[:-1],
                valid_json + "x",
                f"[{valid_json}]",
                "",
                "null",
                json.dumps(fields | self.choice(mutations)),
            ]
            return (
                f" {valid_json}\n" if self.random() < 0.75 else self.choice(malformed)
            )

        return [
            {
                "line_id": line_id,
                "job_name": self.choice(["a", "B", "é"]),
                "json_line": make_json_line(),
            }
            | {
                "written_at": BASE_TIMESTAMP
                + timedelta(minutes=20 * self.randint(0, 9))
            }
            for line_id in self.sample(range(1_000), 250)
        ]

    def vcf_lines(self) -> list[dict]:
        """Generate lines for VCF files with two samples, no samples, conflicting headers or no header."""
        fixed_columns = "#CHROM POS ID REF ALT QUAL FILTER INFO".split()
        headers = {
            0: [*fixed_columns, "FORMAT", "Sé", " s1"],
            1: fixed_columns,
            2: [*fixed_columns, "FORMAT"],
            3: None,
        }
        choices = [
            ["1", "chrX", ""],
            ["7"] * 9 + ["0", "007", "-1", "+1", "٣", "9" * 18, "9" * 19],
            ["."],
            ["A", "acgt", "", "é"],
            ["G", "G,<DEL>", ".", ".,T", ""],
            ["50"],
            ["PASS", ".", "q10;LowDP", ""],
            [
                ".",
                "DP=3",
                "END=90",
                "CIEND=-5,5;END=12;END=x",
                "DP=1;END=",
                "END=1e3",
                "END",
            ],
            ["GT", "GT:DP", "DP:GT", "DP"],
            *[
                [
                    "0/1",
                    "1|1:30",
                    "./.",
                    "3:0/1/2",
                    "1",
                    ".:.|2",
                    "0/0",
                    "0/",
                    "x:1",
                    "1" * 19,
                ]
            ]
            * 2,
        ]
        rows = []
        for line_id in self.sample(range(5_000), 600):
            file_id = self.choice([0, 0, 0, 1, 2, 3])
            header = headers[file_id]
            fields = [
                self.choice(values)
                for values in choices[: len(header or fixed_columns)]
            ]
            edge_cases = [
                [""],
                ["##note"],
                fields[:-1],
                [*fields, "more"],
                [" ".join(fields)],
            ]
            edge_cases += (
                [header, header, header, [*header[:-1], "other"]] if header else []
            )
            line = "\t".join(fields if self.random() < 0.7 else self.choice(edge_cases))
            rows.append(
                {
                    "line_id": line_id,
                    "file_id": file_id,
                    "vcf_line": line + self.choice(["", "", "\r"]),
                }
            )
        return rows

    def weights(self) -> list[dict]:
        """Generate saved network weights with some missing rows, null values and truncated rows."""
        shapes = [
            ("hidden_bias", "", 1, 20),
            ("logits", "", 20, 5),
            ("logits_bias", "", 1, 5),
        ]
        for contig in (1, 2, 10, 17, 22, "X"):
            shapes += [
                ("embedding", f"variants_{contig}", 200, 16),
                ("hidden", f"variants_{contig}", 16, 20),
            ]
        rows = []
        for layer, feature, n_rows, width in shapes:
            for row_num in range(n_rows):
                values = [
                    self.gauss(0, 0.5) if self.random() > 0.02 else None
                    for _ in range(width)
                ]
                if n_rows == 1 or self.random() > 0.05:
                    row_weights = values if self.random() > 0.05 else values[:3]
                    rows.append(
                        {
                            "layer": layer,
                            "feature": feature,
                            "row_num": row_num,
                            "weights": row_weights,
                        }
                    )
        return rows
