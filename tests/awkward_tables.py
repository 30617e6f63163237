"""A small dataset in which nearly every value is an edge case. All data, including corrupt text, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from lakegrade.domains import CLAIMS, DOMAINS, Domain
from lakegrade.sources.settings import load_rules
from lakegrade.sources.tables import SCHEMAS
from tests.support import collect_dicts, make_df, utc

# Names that break naive path handling, SQL quoting or type inference. The first is skewed to half of the rows.
ENTITIES = ["north"] * 5 + ["007", "_é +%41=x", "it's \\ ${x}", "[a]*{b}"]

_DATES = [
    "2020-02-29",
    "2021-06-15",
    "2021-06-15",
    " 2022-01-01 ",
    "2024-02-01",
    "2024-02-02",
    "1900-01-01",
]
_DATES += [
    "9999-12-31",
    "1582-10-10",
    "2023-02-30",
    "0000-01-01",
    "2023-07",
    "2021-6-1",
    "2021-06-15T",
    "",
    None,
]
_TIMESTAMPS = [
    "2024-01-24 00:00:00",
    "2024-01-24 00:00:00.000001",
    " 2024-01-20 23:59:59.5",
    "2023-03-12 02:30:00",
]
_TIMESTAMPS += [
    "2023-11-05 05:30:00.123",
    "1969-12-31 23:59:59.25",
    "2024-01-31",
    "2024-01-05 24:00:00",
    "NaT",
    None,
]
_AMOUNTS = [
    "1.005",
    "2.675",
    "0.125",
    "-0.001",
    "0",
    "+7.",
    ".5",
    " 1.5E2 ",
    "500000.004",
    "500000.01",
    "-12.345",
]
_AMOUNTS += [
    "10",
    "11",
    "12",
    "13",
    "14.50",
    "123456789012.345",
    "1e999",
    "12,5",
    "inf",
    "NaN",
    "1d",
    "0x1F",
    "",
    None,
]
_NAMES = ["Ana", "Ana", "ana", "Anna", " Ána ", "An a", "A😀a", "Bo", "", "None", None]
_IDS = ["hot"] * 12 + [f"id{i}" for i in range(24)] + ["ID1", " id1", "", "None", None]
_TEXTS = [
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    " padded\t",
]
_TEXTS += ["#x", "0012", "", "nan", None]

_VALUES_BY_COLUMN = {
    "customer_id": _IDS,
    "claim_id": _IDS,
    "policy_id": _IDS,
    "entity": [*ENTITIES, " north", "NORTH", "nan", None],
    "first_name": _NAMES,
    "last_name": _NAMES,
    "email": [f"U{i}@x.example" for i in range(60)]
    + ["a.b@c", "@.", "a@b.c@d", " ", None] * 3,
    "phone": [f"+1 (555) 01{i:02}" for i in range(150)]
    + ["000-0000", "123456", "٣٣٣٣٣٣٣", None] * 20,
    "country": ["Nordland", " Nordland\xa0", "d'Ailleurs", "", None],
    "kyc_status": ["VERIFIED", " expired\n", "PENDING", "?", None],
    "segment": ["INDIVIDUAL", "corporate", "é", "～", "😀", None],
    "nb_active_contracts": [
        "1",
        " 2 ",
        "2.7",
        "-1.5",
        "0.99999999999999999",
        "1e2",
        "1e30",
        "two",
        None,
    ],
    "currency": ["EUR", "GBP", "GBP", "JPY", "gbp", None],
    "product_type": ["AUTO", "AUTO", " auto\x85", "HOME", "BOAT", None],
    "claim_type": ["Theft", "theft ", None],
    "status": ["OPEN", "paid", "ACTIVE", " active", "EXPIRED", "", None],
    "_ingested_at": _TIMESTAMPS,
}
_WORDS = [
    "alpha",
    "béta",
    "gamma",
    "delta",
    "minus",
    "zero",
    "unknown",
    "ALPHA",
    "😀",
    "4",
]

RULE_SQL = {
    "customer_country_coherence": "SELECT count(*) FROM {table} WHERE country <> '{expected_country}'",
    "customer_dob_range": "SELECT count(*) FROM {table} WHERE date_of_birth > {today}",
    "customer_kyc_expired": "SELECT count(*) FROM {table} WHERE kyc_status = 'EXPIRED'",
    "claims_uniqueness_id": "SELECT count(claim_id) - count(DISTINCT claim_id) FROM {table}",
    "claims_date_coherence": "SELECT count(*) FROM {table} WHERE hour(_ingested_at) = 2",
    "policies_active_customer": "SELECT count(*) FROM {table} p ANTI JOIN {customer_table} c USING (customer_id)",
}


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, seed: int = 7
) -> None:
    rng = random.Random(seed)
    tables = {
        f"bronze_{domain.name}": _generate_bronze_rows(rng, domain)
        for domain in DOMAINS
    } | {
        "claim_files": _generate_claim_files(rng),
        "quality_log": _generate_log_rows(rng),
        "kb_documents": _generate_documents(rng),
        "questions": _generate_questions(rng),
        "model_replies": _generate_model_replies(rng),
        "entities": [
            {"entity": "north", "country": "Nordland", "list_order": 2},
            {"entity": "007", "country": "d'Ailleurs", "list_order": 2},
            {"entity": "silent", "country": "Nordland", "list_order": 1},
        ],
        "fx_rates": [
            {"currency": "GBP", "rate": 1.17},
            {"currency": "JPY", "rate": 0.00625},
        ],
        "quality_rules": _build_rules(spark),
        "router_keywords": [
            {"keyword": keyword, "list_name": list_name}
            for list_name, keywords in {
                "sql": ["%", "claim", "claims", "claims", "fail", "top "],
                "rag": ["béta", "a_b"],
                "hybrid": ["both"],
                "other": ["gamma"],
            }.items()
            for keyword in keywords
        ],
        "token_vectors": [
            {"token": token, "vector": vector}
            for token, vector in zip(
                _WORDS,
                ([1, 0, 0], [0, 2, 1], [3, 1, 0.5], [0, 0, 1], [-1, 0, 0], [0, 0, 0]),
            )
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_df(spark, SCHEMAS[name], rows).toArrow(),
            output_dir / f"{name}.parquet",
        )


def _generate_value(rng: random.Random, column: str) -> str | None:
    if "date" in column or column == "customer_since":
        return rng.choice(_DATES)
    return rng.choice(
        _AMOUNTS
        if "amount" in column or "premium" in column
        else _VALUES_BY_COLUMN.get(column, _TEXTS)
    )


def _generate_bronze_rows(rng: random.Random, domain: Domain) -> list[dict]:
    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), 500)]
    return [
        {"row_id": row_id, "source_entity": rng.choice(ENTITIES)}
        | {column: _generate_value(rng, column) for column in domain.columns}
        for row_id in row_ids
    ]


def _generate_claim_files(rng: random.Random) -> list[dict]:
    contents = ["", "\ufeff", "\r\n\n", "claim_id", 'claim_id\n""\n \nNA\n"NA"\n"a""b"']
    for _ in range(12):
        header = rng.sample(
            [*CLAIMS.columns, "extra, quoted", "Status"], rng.choice([3, 13, 15])
        )
        header = rng.choice([header, list(CLAIMS.columns)])
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
        writer.writerow(header)
        for _ in range(rng.randrange(12)):
            fields = [_generate_value(rng, column) for column in header]
            writer.writerow(rng.choice([fields] * 8 + [fields[:2], [*fields, ""]]))
        contents.append(rng.choice(["", "\ufeff", "\ufeff\r\n"]) + buffer.getvalue())
    return [
        {
            "path": f"{rng.choice(['007', 'newcomer'])}/in/{i}.csv",
            "delivered_at": utc(2024, 1, rng.randint(1, 9)),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows = []
    for run in range(90):
        start = utc(2023, 11, 4) + timedelta(hours=run // 2 if run < 70 else 9 * run)
        for _ in range(rng.choice([1, 8, 14]) if run < 89 else 40):
            rows.append(
                {
                    "run_id": f"{(run * 37) % 90:08}",
                    "executed_at": start + timedelta(microseconds=rng.randrange(2)),
                    "entity": rng.choice(ENTITIES[:7]),
                    "domain": rng.choice(["claims"] * 5 + ["policies"]),
                    "check_level": "domain_specific",
                    "check_name": rng.choice(
                        ["claims_amount_positive", "claims_amount_positive", "gone"]
                    ),
                    "check_category": rng.choice(
                        ["Completeness", "Uniqueness", "Range", "range", "Unknown"]
                    ),
                    "description": rng.choice(_TEXTS),
                    "rows_total": rng.choice([100, 100, 0, None]),
                    "rows_failed": rng.choice([0, 1, 2, -1, None]),
                    "failed_pct": rng.choice(
                        [0.0, 0.07, 0.07, 0.07, 0.17, 0.1701, 100.0, 101.0, -1.0, None]
                    ),
                    "status": rng.choice(
                        ["PASS", "WARN", "FAIL", "FAIL", "FAIL", "ERROR", "pass"]
                    ),
                }
            )
    return [*rows, *rows[::9], rows[0] | {"run_id": "RUN00001"}]


def _generate_text(rng: random.Random, length: int) -> str:
    return " ".join(rng.choices(_WORDS, k=length))[: length - 1] + "."


def _generate_documents(rng: random.Random) -> list[dict]:
    def generate_content() -> str:
        lengths = rng.choices(
            [3, 20, 298, 299, 300, 599, 600, 601, 1000, 1001, 1050],
            k=rng.randrange(1, 7),
        )
        separators = ["\n\n", "\n\n\n", "\n\n \xa0\n\n", "\r\n\r\n"]
        return "".join(
            _generate_text(rng, length) + rng.choice(separators) for length in lengths
        )

    files = {f"note {i}.v1.md": generate_content() for i in range(14)}
    files |= {
        ".md": "alpha",
        "copy.md.md": "alpha",
        "blank.md": " \n\n\t",
        "zero.md": "zero",
        "skipped.MD": "alpha",
    }
    return [
        {
            "source": source,
            "modified_at": utc(2024, 1, 1) - timedelta(seconds=rng.randrange(2)),
            "text": content,
        }
        for source, content in files.items()
    ]


def _generate_questions(rng: random.Random) -> list[dict]:
    words = [
        *_WORDS,
        "north",
        "007",
        "silent",
        "FAILED",
        "warn",
        "claims",
        "underwriting",
        "both",
        "5%",
        "a_b",
        "top",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(5))) for _ in range(100)] + [
        "alpha minus",
        None,
    ]
    return [
        {
            "question_id": i - 5,
            "asked_at": utc(2023, 11, 5, 4) + timedelta(minutes=30 * rng.randrange(8)),
            "question": text,
            "router_reply": rng.choice(["SQL", "storage", "sql or hybrid", "", None]),
        }
        for i, text in enumerate(texts + ["delta gamma?"] * 50)
    ]


def _generate_model_replies(rng: random.Random) -> list[dict]:
    return [
        {
            "question_id": question_id,
            "sql_reply": rng.choice(
                [
                    "SELECT count(*) FROM gold.claims_kpis",
                    "select nothing",
                    "Sorry.",
                    None,
                ]
            ),
            "chat_reply": rng.choice(["alpha", " ", None]),
            "chat_error": rng.choice([None, None, "", "timeout"]),
        }
        for question_id in range(200)
    ]


def _build_rules(spark: SparkSession) -> list[dict]:
    rules = {rule["check_name"]: rule for rule in collect_dicts(load_rules(spark))}
    del rules["claims_amount_extreme"]
    for check_name, sql_text in RULE_SQL.items():
        rules[check_name]["sql_text"] = sql_text
    rules["policies_premium_positive"] |= {
        "warn_threshold": None,
        "fail_threshold": None,
        "category": None,
    }
    rules["customer_kyc_expired"] |= {"domain": "claims", "description": None}
    rules["customer_dob_range"] |= {"check_level": "entity_local", "entity": "007"}
    rules["customer_email_format"] |= {
        "check_level": "entity_local",
        "entity": "north",
        "sql_text": None,
    }
    rules["customer_completeness_email"] |= {"check_level": "entity_local"}
    return [
        *rules.values(),
        {"check_name": "stray", "domain": "brokers", "check_level": "group_mandatory"},
    ]
