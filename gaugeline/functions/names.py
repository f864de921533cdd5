"""The device behind a urn, however a gateway spells it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SPACES = " \t\n\v\f\r"


@F.pandas_udf(StringType())
def device_name(urns: pd.Series) -> pd.Series:
    """``urns`` without white space at the ends, in lower case and Unicode form NFC."""
    return urns.map(lambda urn: unicodedata.normalize("NFC", urn.strip(SPACES).lower()), na_action="ignore")


def spellings(rows: DataFrame) -> DataFrame:
    """Each distinct ``urn`` with its ``device`` and number of ``readings``.

    Names are worked out once for each spelling, not for each reading.
    """
    return rows.groupBy("urn").agg(F.count("*").alias("readings")).withColumn("device", device_name("urn"))
