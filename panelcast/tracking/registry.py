"""Model registry that records selected runs as numbered versions of a named model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.ordering import with_group_row_number
from panelcast.sources.sinks import materialize
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import create_local_dataframe

_SCHEMA = "experiment_id bigint, job_id bigint, run_id bigint, model_name string, registered_version bigint"
