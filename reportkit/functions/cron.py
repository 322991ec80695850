"""Five-field cron rules expanded into the values each field allows.

Fields are minute, hour, day of month, month and day of week. Each is '*',
'*/k', a number, 'm-n', 'm-n/k', or a comma list of these; day of week 0 and
7 both mean Sunday. Day of month and day of week are both required (ANDed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, lowest, highest) of each cron field, in rule order.
CRON_FIELDS = [("minute", 0, 59), ("hour", 0, 23), ("day", 1, 31), ("month", 1, 12), ("weekday", 0, 7)]


def _item_values(item: Column, lo: int, hi: int) -> Column:
    """Values allowed by one comma item, or NULL when the item cannot be read."""
    star = F.regexp_extract(item, r"^\*(?:/([0-9]+))?$", 1)
    is_star = F.regexp_like(item, F.lit(r"^\*(/[0-9]+)?$"))
    rng = F.regexp_like(item, F.lit(r"^[0-9]+(-[0-9]+(/[0-9]+)?)?$"))
    a = F.regexp_extract(item, r"^([0-9]+)", 1).try_cast("int")
    b = F.coalesce(F.nullif(F.regexp_extract(item, r"^[0-9]+-([0-9]+)", 1), F.lit("")).try_cast("int"), a)
    step_txt = F.when(is_star, star).otherwise(F.regexp_extract(item, r"/([0-9]+)$", 1))
    has_step = step_txt != ""
    step = F.when(has_step, step_txt.try_cast("int")).otherwise(F.lit(1))
    start = F.when(is_star, F.lit(lo)).otherwise(a)
    stop = F.when(is_star, F.lit(hi)).otherwise(b)
    ok = (is_star | rng) & (step > 0) & (start >= lo) & (stop <= hi) & (start <= stop)
    return F.when(ok, F.sequence(start, stop, step))


def field_values(field: Column, lo: int, hi: int) -> Column:
    """Sorted distinct values a cron field allows; NULL if any item is unreadable."""
    items = F.split(field, ",")
    parts = F.transform(items, lambda it: _item_values(it, lo, hi))
    valid = F.forall(parts, lambda p: p.isNotNull())
    return F.when(valid, F.array_sort(F.array_distinct(F.flatten(parts))))


def expand_rule(rule: Column) -> tuple[Column, Column]:
    """(struct of allowed values per field, status) of a cron rule.

    status is 'ok', 'no_rule' (NULL or not five fields, matches nothing) or
    'unreadable' (a field could not be read: the rule is rejected).
    """
    fields = F.split(F.regexp_replace(rule, r"^\s+|\s+$", ""), r"\s+")
    five = F.size(fields) == 5
    values = [field_values(F.get(fields, i), lo, hi).alias(name) for i, (name, lo, hi) in enumerate(CRON_FIELDS)]
    allowed = F.struct(*values)
    readable = F.lit(True)
    for i, (name, lo, hi) in enumerate(CRON_FIELDS):
        readable = readable & field_values(F.get(fields, i), lo, hi).isNotNull()
    status = F.when(rule.isNull() | ~five, F.lit("no_rule")).when(~readable, F.lit("unreadable")).otherwise(F.lit("ok"))
    return allowed, status
