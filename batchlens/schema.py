"""Names and types of the brewery tables and of the model features."""

from __future__ import annotations

from pyspark.sql import types as T

# Header of the brewhouse CSV exports: the 20 batch columns in file order.
EXPORT_HEADER = [
    "Batch_ID",
    "Brew_Date",
    "Beer_Style",
    "SKU",
    "Location",
    "Fermentation_Time",
    "Temperature",
    "pH_Level",
    "Gravity",
    "Alcohol_Content",
    "Bitterness",
    "Color",
    "Ingredient_Ratio",
    "Volume_Produced",
    "Total_Sales",
    "Quality_Score",
    "Brewhouse_Efficiency",
    "Loss_During_Brewing",
    "Loss_During_Fermentation",
    "Loss_During_Bottling_Kegging",
]

# Declared type of each batch column, keyed by the lower-cased header name.
BATCH_TYPES: dict[str, T.DataType] = {
    "batch_id": T.LongType(),
    "brew_date": T.StringType(),
    "beer_style": T.StringType(),
    "sku": T.StringType(),
    "location": T.StringType(),
    "fermentation_time": T.IntegerType(),
    "temperature": T.DoubleType(),
    "ph_level": T.DoubleType(),
    "gravity": T.DoubleType(),
    "alcohol_content": T.DoubleType(),
    "bitterness": T.IntegerType(),
    "color": T.IntegerType(),
    "ingredient_ratio": T.StringType(),
    "volume_produced": T.IntegerType(),
    "total_sales": T.DoubleType(),
    "quality_score": T.DoubleType(),
    "brewhouse_efficiency": T.DoubleType(),
    "loss_during_brewing": T.DoubleType(),
    "loss_during_fermentation": T.DoubleType(),
    "loss_during_bottling_kegging": T.DoubleType(),
}

BATCH_COLUMNS = [h.lower() for h in EXPORT_HEADER]

BATCH_SCHEMA = T.StructType([T.StructField(c, BATCH_TYPES[c], True) for c in BATCH_COLUMNS])

# Pending batches are not yet scored, so they lack the quality column.
PENDING_COLUMNS = [c for c in BATCH_COLUMNS if c != "quality_score"]

# Schema of the landing table: one row per delivered CSV line.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
    ]
)

CATEGORY_COLUMNS = ["beer_style", "sku", "location"]

# The four brewing parameters profiled by the summary statistics.
BREWING_PARAMETERS = ["fermentation_time", "temperature", "ph_level", "gravity"]

# The 16 model features, in the order the feature vector is assembled.
FEATURE_COLUMNS = [
    "fermentation_time",
    "temperature",
    "ph_level",
    "gravity",
    "brew_ratio",
    "sales_efficiency",
    "alcohol_content",
    "bitterness",
    "color",
    "volume_produced",
    "loss_during_brewing",
    "loss_during_fermentation",
    "loss_during_bottling_kegging",
    "ingredient2",
    "ingredient3",
    "brewhouse_efficiency",
]

LABEL_COLUMN = "quality_score"


def type_name(dtype: T.DataType) -> str:
    """SQL spelling of a declared column type (BIGINT, INT, DOUBLE, STRING)."""
    return {
        T.LongType(): "BIGINT",
        T.IntegerType(): "INT",
        T.DoubleType(): "DOUBLE",
        T.StringType(): "STRING",
    }[dtype]


def double_columns(df_or_fields) -> list[str]:
    """Names of the DOUBLE columns of a DataFrame (or of a list of fields)."""
    fields = df_or_fields.schema.fields if hasattr(df_or_fields, "schema") else df_or_fields
    return [f.name for f in fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
