"""The rules that producers keep in their order documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions import columns as C

PAYMENT_TYPES = ("Credit Card", "Wallet", "Cash")
STATUSES = (schemas.PENDING, "Shipped", schemas.DELIVERED)

#: How far a stored total may lie from that of its lines.
TOTAL_TOLERANCE = "0.01"


def _holds(condition: Column) -> Column:
    """The condition, with null as a breach."""
    return F.coalesce(condition, F.lit(False))


def _same_order_id() -> Column:
    order_id = F.col("order.order_id")
    lines = F.coalesce(F.forall("order_items", lambda line: line["order_id"].eqNullSafe(order_id)), F.lit(True))
    delivery = F.col("delivery").isNull() | F.col("delivery.order_id").eqNullSafe(order_id)
    return order_id.isNotNull() & lines & delivery


def _total_fits() -> Column:
    """Whether the total is that of the lines; a total is not tested if its
    discount, or a price or quantity, is unknown."""
    total, zero = F.col("order.total_amount"), F.lit(0).cast(schemas.TOTAL_MONEY)
    gross = F.aggregate(F.coalesce("order_items", F.array().cast(schemas.ORDER_ITEMS)), zero,
                        lambda acc, line: (acc + line["price"] * line["quantity"]).cast(schemas.TOTAL_MONEY))
    # Four decimal places hold the product of cents and a discount in hundredths exactly.
    expected = (gross.cast(T.DecimalType(32, 2)) * (F.lit(1).cast(schemas.DISCOUNT) - F.col("order.discount"))).cast(T.DecimalType(38, 4))
    distance = F.abs(total - expected)
    return total.isNotNull() & F.coalesce(distance <= F.lit(TOTAL_TOLERANCE).cast(schemas.MONEY), F.lit(True))


def broken_rules() -> Column:
    """Names of the rules that an order row breaks, an empty list if none.  A
    row without a readable order breaks only ``unreadable``."""
    rules = {
        "order_time": C.parse_time("order.order_time").isNotNull(),
        "payment_type": _holds(F.col("order.payment_type").isin(*PAYMENT_TYPES)),
        "status": _holds(F.col("delivery.status").isin(*STATUSES)),
        "line_count": _holds(F.col("order.quantity") == F.coalesce(F.array_size("order_items"), F.lit(0))),
        "order_id": _same_order_id(),
        "total_amount": _total_fits(),
    }
    broken = F.array_compact(F.array(*[F.when(~kept, F.lit(name)) for name, kept in rules.items()]))
    return F.when(F.col("order").isNull(), F.array(F.lit("unreadable"))).otherwise(broken)
