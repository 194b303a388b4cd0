"""Required-field checks that refuse rows with a reason instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing_reason(required: list[str], text_not_blank: list[str]) -> Column:
    """'missing:' plus the comma-separated names of missing fields, else null.

    A field is missing when null; fields in ``text_not_blank`` are also
    missing when empty or only white space.
    """
    checks = []
    for name in required:
        miss = F.col(name).isNull()
        if name in text_not_blank:
            miss = miss | F.col(name).rlike(r"\A\s*\z")
        checks.append(F.when(miss, F.lit(name)))
    names = F.array_compact(F.array(*checks))
    return F.when(F.size(names) > 0, F.concat(F.lit("missing:"), F.array_join(names, ",")))
