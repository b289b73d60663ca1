"""Selection of the most serious charge among the four charge slots of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.text import blank
from cohortflow.schemas import CRIME_SLOTS


def most_serious(slots: Sequence[tuple[int, str, str]] = CRIME_SLOTS) -> Column:
    """Struct ``(crime_class, slot, crime)`` of the most serious charge.

    Seriousness is the class compared as binary text (``A1 < A2 < B < ... < E < U``).
    The scan starts at slot 1 and walks the later slots in order, stopping at the
    first blank class, so slot *i* competes only when the classes of slots 2..i
    are all filled.  A blank first class is never beaten and ties keep the earlier
    slot; both follow from taking the least ``(class, slot)`` struct.
    """
    first_slot, first_crime, first_class = slots[0]
    candidates = [F.struct(blank(F.col(first_class)).alias("crime_class"), F.lit(first_slot).alias("slot"),
                           blank(F.col(first_crime)).alias("crime"))]
    open_chain = F.lit(True)
    for slot, crime, cls in slots[1:]:
        cls_text = blank(F.col(cls))
        open_chain = open_chain & (cls_text != "")
        candidates.append(
            F.when(
                open_chain,
                F.struct(cls_text.alias("crime_class"), F.lit(slot).alias("slot"), blank(F.col(crime)).alias("crime")),
            )
        )
    return F.least(*candidates)
