"""Small synthetic extracts generated by the tests.

The edge-case extract samples every column from a short list of edge values to combine ties, boundaries and nulls.
It is skewed: one customer has a third of the rows and duplicates of one row make up a sixth. IDs use all 64 bits.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnmill.sources.schemas import SOURCE_SCHEMAS
from tests.helpers import days_before_today, utc_timestamp

HOT_CUSTOMER = 2**62 + 1
KNOWN_CUSTOMER_IDS = [
    HOT_CUSTOMER,
    -(2**63),
    -1,
    0,
    2**31 - 1,
    2**31,
    *(2**53 + offset for offset in range(114)),
]
REFERENCED_CUSTOMER_IDS = [*KNOWN_CUSTOMER_IDS[:-10], 7, 8, 9, *[HOT_CUSTOMER] * 55]
FILES_PER_TABLE = 4

BOUNDARY_TIMESTAMPS = [
    datetime(2025, 9, 3, 2, tzinfo=UTC),
    datetime(2025, 10, 20, 23, 45, tzinfo=UTC),
    datetime(2025, 11, 1, tzinfo=UTC),
    *(
        utc_timestamp(1),
        utc_timestamp(15),
        utc_timestamp(24),
        utc_timestamp(27, 12, 7, 30),
        utc_timestamp(30, 3),
        utc_timestamp(31),
        utc_timestamp(31, 3),
        utc_timestamp(31, 23),
    ),
    datetime(2026, 1, 1, tzinfo=UTC),
    datetime(2026, 1, 2, 0, 0, 30, tzinfo=UTC),
]
TIMESTAMPS = [
    boundary + timedelta(microseconds=offset)
    for boundary in BOUNDARY_TIMESTAMPS
    for offset in (-1, 0, 1)
]
DAYS = [
    days_before_today(days)
    for days in (-20, -1, 0, 1, 2, 7, 8, 9, 29, 30, 31, 33, 60, 61, 200, 364, 365, 1200)
]
AMOUNTS = [
    -40.1,
    -0.01,
    0.0,
    0.1,
    0.2,
    0.3,
    33.33,
    99.99,
    100.0,
    999.7,
    1000.0,
    5000.0,
    5000.01,
    10000.01,
]
AGES = [-5, 17, 18, 25, 31, 40, 47, 55, 68, 100, 101]
STATUSES = ["success", "SUCCESS", " success", "failed", "FAILED", "RUNNING"]


def write_empty_extract(output_dir: Path) -> str:
    for table_name in SOURCE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, []), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def write_edge_case_extract(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for table_name, rows in _generate_edge_case_tables(rng).items():
        rng.shuffle(rows)
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            path = output_dir / f"{table_name}.parquet" / f"{part}.parquet"
            pq.write_table(
                _to_arrow_table(table_name, rows[part::FILES_PER_TABLE]), path
            )
    return str(output_dir)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table_name]))
    )


def _generate_edge_case_tables(rng: random.Random) -> dict[str, list[dict]]:
    def add_random_columns(
        base_rows: Sequence[Mapping[str, Any]], **nullable_columns: Sequence[Any]
    ) -> list[dict]:
        def sample_or_null(values: Sequence[Any]) -> Any:
            return None if rng.random() < 0.07 else rng.choice(values)

        return [
            {
                **row,
                **{
                    name: sample_or_null(values)
                    for name, values in nullable_columns.items()
                },
            }
            for row in base_rows
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return [
            *rows,
            *rng.choices(rows, k=len(rows) // 10),
            *[rows[0]] * (len(rows) // 5),
        ]

    choice = rng.choice
    known_customers = [
        {"customer_id": customer_id} for customer_id in KNOWN_CUSTOMER_IDS
    ]
    referenced_customers = [
        {"customer_id": customer_id}
        for customer_id in dict.fromkeys(REFERENCED_CUSTOMER_IDS)
    ]
    transaction_ids = [2**63 - 1 - 3 * i for i in range(700)]
    basket_line_keys = dict.fromkeys(
        (choice([*transaction_ids[:150], 5]), rng.randint(1, 4)) for _ in range(400)
    )
    feature_keys = dict.fromkeys(
        (choice(REFERENCED_CUSTOMER_IDS), choice(TIMESTAMPS)) for _ in range(700)
    )
    return {
        "raw_customers": add_random_columns(
            known_customers,
            age=AGES,
            customer_since_date=[*DAYS, *[date(2019, 1, 1)] * 12],
            segment=[
                "young_active",
                "mid_stable",
                "senior_declining",
                "new_customer",
                "YOUNG_ACTIVE",
                "",
            ],
            shopper_segment=[
                "premium",
                "frequent",
                "occasional",
                "bargain",
                "new",
                "premium ",
            ],
            income=[0, 50_000, 2**40],
            city=["", "Zürich", "Zürich", "it's a\\note\n" * 200],
            preferred_channel=["web", "mobile", "store"],
            email_subscriber=[True, False],
        ),
        "raw_transactions": add_duplicates(
            add_random_columns(
                [
                    {"transaction_id": txn_id, "change_timestamp": choice(TIMESTAMPS)}
                    for txn_id in transaction_ids
                ],
                customer_id=REFERENCED_CUSTOMER_IDS,
                amount=AMOUNTS,
                transaction_date=DAYS,
                channel=["web", "WEB", "store "],
                is_promotion=[True, False],
                discount_applied=[0.0, 0.2],
            )
        ),
        "basket_lines": add_duplicates(
            add_random_columns(
                [
                    {"transaction_id": txn_id, "line_number": line_number}
                    for txn_id, line_number in basket_line_keys
                ],
                product_id=[1, 1, 1, 1, *range(12)],
                quantity=[-1, 0, 1, 3, 2**31 - 1],
            )
        ),
        "products": add_random_columns(
            [{"product_id": product_id} for product_id in range(1, 11)],
            product_name=["lamp", " Lamp", "x" * 3000],
            category=["Home", "HOME"],
            base_price=[0.0, 0.1, 19.99, 707.35],
            unit_cost=[0.05, 12.0],
            stock_quantity=[-3, 10],
        ),
        "customer_labels": add_random_columns(
            referenced_customers,
            churn_label=[0, 0, 0, 0, 1, 1, 1, 2],
            label_timestamp=TIMESTAMPS,
        ),
        "feature_updates": add_duplicates(
            add_random_columns(
                [
                    {
                        "customer_id": customer_id,
                        "feature_timestamp": timestamp,
                        "update_timestamp": choice(TIMESTAMPS),
                    }
                    for customer_id, timestamp in feature_keys
                ],
                age=AGES,
                customer_tenure_days=range(3000),
                total_transactions_30d=range(9),
                total_spend_30d=AMOUNTS,
                avg_transaction_value_30d=[-500.5, -20.25, 3.0],
                days_since_last_transaction=[0, 5, 59, 60, 61, 999],
                is_high_value=[0],
                is_frequent_buyer=[0, 1],
            )
        ),
        "stream_events": add_duplicates(
            add_random_columns(
                [
                    {"event_id": f"e{i}", "received_timestamp": choice(TIMESTAMPS)}
                    for i in range(400)
                ],
                customer_id=REFERENCED_CUSTOMER_IDS,
                event_timestamp=[
                    *TIMESTAMPS[-12:],
                    datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
                ],
                event_type=["purchase", "PURCHASE", "page_view ", ""],
                session_id=["s1", "s" * 2000],
            )
        ),
        "inference_log": add_duplicates(
            add_random_columns(
                [
                    {
                        "request_id": (i - 450) * 2**54,
                        "prediction_date": choice(DAYS[:11]),
                    }
                    for i in range(900)
                ],
                customer_id=REFERENCED_CUSTOMER_IDS,
                model_name=["churn_model", "churn_model", "CHURN_MODEL"],
                model_version=[1, 1, 2],
                prediction_timestamp=TIMESTAMPS,
                prediction=[0, 0, 1, 1, 2],
                prediction_confidence=[0.5, 0.6, 0.7, 0.9, 1.0],
                inference_time_ms=[
                    *(i * 7.3 for i in range(40)),
                    499.9,
                    500.0,
                    30_000.0,
                ],
                actual_label=[0, 1, 1, -1],
                endpoint_name=["churn-main", "churn-main", "churn-main ", "other"],
                endpoint_state=["READY", "READY", "READY", "ready", "NOT_READY"],
                status_code=[*[200] * 40, 399, 400, 504],
            )
        ),
        "ab_assignments": add_duplicates(
            add_random_columns(
                referenced_customers * 2,
                ab_variant=["control", "treatment", "Control"],
                assignment_date=DAYS[2:5],
            )
        ),
        "ab_outcomes": add_duplicates(
            add_random_columns(
                known_customers,
                converted=[0, 0, 1],
                conversion_value=AMOUNTS,
                conversion_date=DAYS,
            )
        ),
        "job_runs": add_duplicates(
            add_random_columns(
                [{"run_id": choice("aZé") + str(i)} for i in range(400)],
                job_name=[
                    "feature_computation",
                    "publish_online",
                    "Feature_Computation",
                ],
                run_timestamp=TIMESTAMPS,
                status=STATUSES,
                duration_seconds=[-1.5, 0.0, 0.25, 90.0],
                num_customers_processed=[0, 1000, 2**40],
                num_features_computed=[0, 8],
                published_table=["a", "A", "b", *map(str, range(12))],
                error_message=["", "first line\nsecond line"],
            )
        ),
        "compute_usage": add_duplicates(
            add_random_columns(
                [{"usage_date": choice(DAYS)} for _ in range(150)],
                cluster_name=["etl", "ETL", "etl "],
                dbu_consumed=[-2.5, 0.001, 148.382],
                dbu_cost=[0.08, 0.31],
                cluster_uptime_hours=[0.04, 17.0],
            )
        ),
    }
