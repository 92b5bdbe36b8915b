"""Parameter files: ``<classifier>_<speciality>.json``, mapping ``<classifier>__<parameter>`` to a value."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.json_text import with_json_value
from furlong.operators.bounded import create_local_df
from furlong.operators.skew import latest_per_key
from furlong.schemas import INPUT_TABLES, SPECIALITIES, to_ddl
from furlong.sources import files

# Classifiers that can be configured by a parameter file.
SUPPORTED_CLASSIFIERS = (
    "adaboostclassifier",
    "ridgeclassifier",
    "sgdclassifier",
    "mlpclassifier",
    "kneighborsclassifier",
    "decisiontreeclassifier",
)

_FILE_NAME_PATTERN = r"\A([a-z]*classifier)_([a-z_]+)\.json\z"


def parse_classifier_names(names: str | None) -> tuple[str, ...]:
    """Parse comma-separated short names such as ``ridge,sgd``. Unknown names are ignored; None selects all."""
    if names is None:
        return SUPPORTED_CLASSIFIERS
    requested_names = set(names.lower().split(","))
    return tuple(
        name
        for name in SUPPORTED_CLASSIFIERS
        if name.removesuffix("classifier") in requested_names
    )


def read_parameter_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in a directory as one row of ``file_name`` and ``body``."""
    if not files.exists(spark, directory):
        return create_local_df(spark, [], to_ddl(INPUT_TABLES["param_files"]))
    raw_df = spark.read.text(directory, wholetext=True)
    return raw_df.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
    )


def serialize_parameters(classifier: str, parameters: Mapping[str, Any]) -> str:
    """Serialize parameters to the JSON body of a parameter file."""
    return json.dumps(
        {f"{classifier}__{name}": value for name, value in parameters.items()},
        sort_keys=True,
    )


def write_parameter_file(
    spark: SparkSession,
    directory: str,
    classifier: str,
    specialite: str,
    parameters: Mapping[str, Any],
) -> None:
    """Write the parameter file for one classifier and speciality."""
    body = serialize_parameters(classifier, parameters)
    files.write_bytes(
        spark, f"{directory}/{classifier}_{specialite}.json", body.encode()
    )


def parse_parameter_files(param_files_df: DataFrame) -> DataFrame:
    """Return one row per parameter in each well-formed file, keeping the last value of a duplicate key."""
    members_df = _with_json_members(
        param_files_df.filter(F.col("file_name").rlike(_FILE_NAME_PATTERN))
    ).select(
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("classifier"),
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 2).alias("specialite"),
        F.posexplode("members").alias("position", "member", "value"),
    )
    value = F.col("value")
    value_type = F.schema_of_variant("value")
    typed_df = members_df.withColumns(
        {
            "value_text": F.when(
                value_type.isin("STRING", "BOOLEAN"), value.cast("string")
            ),
            "value_number": F.when(
                value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast("double")
            ),
        }
    )
    deduplicated_df = latest_per_key(
        typed_df.drop("value"), ["classifier", "specialite", "member"], ["position"]
    )
    param = F.replace("member", F.concat("classifier", F.lit("__"))).alias("param")
    return deduplicated_df.select(
        "classifier", "specialite", param, "value_text", "value_number"
    )


def build_parameter_registry(
    param_files_df: DataFrame, selected: Sequence[str] = SUPPORTED_CLASSIFIERS
) -> DataFrame:
    """Return the file state (``absent``, ``broken`` or ``ready``) for each supported classifier and speciality."""
    expected_files = [
        (
            f"{classifier}_{specialite}.json",
            classifier,
            specialite,
            classifier in selected,
        )
        for classifier in SUPPORTED_CLASSIFIERS
        for specialite in SPECIALITIES
    ]
    schema = "file_name string, classifier string, specialite string, selected boolean"
    existing_df = _with_json_members(
        param_files_df.filter(
            F.col("file_name").isin([row[0] for row in expected_files])
        )
    )
    state = (
        F.when(F.col("body").isNull(), "absent")
        .when(F.col("members").isNull(), "broken")
        .otherwise("ready")
    )
    n_params = F.array_size(F.array_distinct(F.map_keys("members")))
    return (
        create_local_df(param_files_df.sparkSession, expected_files, schema)
        .join(existing_df, "file_name", "left")
        .withColumns({"state": state, "n_params": n_params})
        .select("classifier", "specialite", "state", "n_params", "selected", "body")
    )


def _with_json_members(param_files_df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``members`` map, which is null unless the body is a well-formed JSON object."""
    return with_json_value(
        param_files_df, "body", "map<string, variant>"
    ).withColumnRenamed("value", "members")
