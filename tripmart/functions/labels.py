"""Labels for the codes reported by taxi meters."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNKNOWN = "Unknown"

# Rate codes and payment codes defined by the trip record format.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

STANDARD_RATE = 1
CREDIT_CARD = 1
CASH = 2
DISPUTE = 4


def _code_to_label(column: str, labels: Mapping[int, str]) -> Column:
    """Map codes to labels. Unmapped codes become 'Unknown' and nulls stay null."""
    cases = " ".join(
        f"WHEN {column} = {code} THEN '{label}'" for code, label in labels.items()
    )
    return expr(f"CASE {cases} WHEN {column} IS NOT NULL THEN '{UNKNOWN}' END")


def payment_name() -> Column:
    """Return the payment type label as ``payment_type_name``."""
    return _code_to_label("payment_type", PAYMENT_TYPES).alias("payment_type_name")


def rate_name() -> Column:
    """Return the rate code label as ``rate_code_name``."""
    return _code_to_label("ratecodeid", RATE_CODES).alias("rate_code_name")
