"""Model registry that stores models by name and version, along with their feature lookups.

Storing the lookups with the model lets callers score from lookup keys alone and guarantees that
inference uses the same features as training.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from churnmill.functions.clock import utc_now
from churnmill.ml.forest import ForestModel
from churnmill.ml.logistic import LogisticModel
from churnmill.sources.catalog import Namespace, TableSpec
from churnmill.sources.scratch import unique_name
from churnmill.store.lookups import FeatureLookup, Tables, apply_lookups

Model = LogisticModel | ForestModel
MODEL_KINDS = {model.kind: model for model in (LogisticModel, ForestModel)}

MODEL_VERSIONS = TableSpec(
    "model_versions",
    "Registered models with their feature lookups and input schema",
    ("model_name", "model_version"),
    """model_name string, model_version int, registered_at timestamp, model_type string, model string,
    lookups string, input_schema string""",
)


@dataclass(frozen=True)
class RegisteredModel:
    name: str
    version: int
    model: Model
    lookups: Sequence[FeatureLookup]
    input_schema: str

    def score(
        self, keys_df: DataFrame, tables: Tables, as_of: datetime | None = None
    ) -> DataFrame:
        """Add `churn_probability` and `prediction` to `keys_df`. Both are null if any feature is missing.

        Point-in-time lookups whose timestamp column is not in `keys_df` use `as_of`, which defaults to now.
        """
        missing_timestamp_cols = {lookup.as_of_column for lookup in self.lookups} - {
            None,
            *keys_df.columns,
        }
        timestamped_df = keys_df.withColumns(
            dict.fromkeys(missing_timestamp_cols, lit(as_of or utc_now()))
        )
        scoring_schema = StructType(
            [*keys_df.schema, *StructType.fromDDL(self.input_schema)]
        ).toNullable()
        features_df = apply_lookups(timestamped_df, self.lookups, tables).to(
            scoring_schema
        )
        return self.model.score(features_df).select(
            *keys_df.columns, "churn_probability", "prediction"
        )


def register_model(
    namespace: Namespace,
    name: str,
    model: Model,
    lookups: Sequence[FeatureLookup],
    input_schema: str,
) -> int:
    """Register a new model version under `name` and return its version number, starting at 1."""
    versions_table = namespace.ensure(MODEL_VERSIONS)
    latest = (
        _get_versions_descending(versions_table.read(), name)
        .select("model_version")
        .first()
    )
    version = latest.model_version + 1 if latest else 1
    model_payload = model.save(f"{namespace.location}/models/{unique_name(model.kind)}")
    versions_table.append_records(
        {
            "model_name": name,
            "model_version": version,
            "registered_at": utc_now(),
            "model_type": model.kind,
            "model": json.dumps(model_payload),
            "lookups": json.dumps([asdict(lookup) for lookup in lookups]),
            "input_schema": input_schema,
        }
    )
    return version


def load_model(
    namespace: Namespace, name: str, version: int | None = None
) -> RegisteredModel:
    """Load a registered model, defaulting to its latest version."""
    versions_df = _get_versions_descending(
        namespace.ensure(MODEL_VERSIONS).read(), name
    )
    entry = (
        versions_df
        if version is None
        else versions_df.filter(col("model_version") == version)
    ).first()
    if entry is None:
        raise LookupError(
            f"{namespace.name} has no model {name!r}"
            + (f" in version {version}" if version else "")
        )
    return RegisteredModel(
        name,
        entry.model_version,
        MODEL_KINDS[entry.model_type].load(json.loads(entry.model)),
        [FeatureLookup(**fields) for fields in json.loads(entry.lookups)],
        entry.input_schema,
    )


def _get_versions_descending(versions_df: DataFrame, name: str) -> DataFrame:
    return versions_df.filter(col("model_name") == name).orderBy(desc("model_version"))
