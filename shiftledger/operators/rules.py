"""Ordered classification rules, recoding and masking, with the default rule tables.

A rule set is applied in order and each match overwrites the previous
label, so the last matching rule wins.  Like the spreadsheet logic it
replaces, a rule whose tested value is missing makes the result missing,
unless the rule is a membership test, which is never missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._util import as_col


@dataclass(frozen=True)
class Rule:
    """``column`` tested by ``op`` against ``values``; on a match the label becomes ``label``.

    ``op`` is ``contains`` (any of the values is a substring, case-sensitive),
    ``equals`` (equal to the single value) or ``in`` (membership, never missing).
    """

    column: str
    op: str
    values: tuple
    label: str

    def condition(self) -> Column:
        c = F.col(self.column)
        if self.op == "contains":
            cond = None
            for v in self.values:
                part = c.contains(v)
                cond = part if cond is None else (cond | part)
            return cond
        if self.op == "equals":
            return c == F.lit(self.values[0])
        if self.op == "in":
            return F.coalesce(c.isin(*self.values), F.lit(False))
        raise ValueError(f"unknown rule op {self.op!r}")

    def erases_on_null(self) -> bool:
        return self.op != "in"


def classify(rules, default=None) -> Column:
    """Label from ordered rules: the last matching rule wins, a missing test erases."""
    expr = F.lit(default).cast("string")
    for rule in rules:
        cond = rule.condition()
        nxt = F.when(cond, F.lit(rule.label)).otherwise(expr)
        if rule.erases_on_null():
            nxt = F.when(F.col(rule.column).isNull(), F.lit(None).cast("string")).otherwise(nxt)
        expr = nxt
    return expr


def recode(c, mapping: dict) -> Column:
    """Replace values found in ``mapping``; other values, and nulls, pass through."""
    col = as_col(c)
    if not mapping:
        return col
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == F.lit(old), F.lit(new)) if expr is None else expr.when(col == F.lit(old), F.lit(new))
    return expr.otherwise(col)


def unrecode(c, mapping: dict) -> Column:
    """Undo ``recode`` for a one-to-one mapping."""
    return recode(c, {v: k for k, v in mapping.items()})


def mask(value, when_cond: Column) -> Column:
    """The value, or null where ``when_cond`` holds."""
    return F.when(F.coalesce(when_cond, F.lit(False)), F.lit(None)).otherwise(as_col(value))


# Department of a timecard line from its job title (case-sensitive, last match wins).
ACTUAL_DEPARTMENT_RULES = (
    Rule("job_desc", "contains", ("RAMP",), "RAMP"),
    Rule("job_desc", "contains", ("CLEANER",), "CLEANER"),
    Rule("job_desc", "in", ("J9-AGENTSPECIALIST", "Y61-CHIEF MAINLAND CSR",
                            "J3E2-CUSTOMER SVC CHIEF AGENT", "J5E2-CUSTOMER SVC AGENT"), "GS"),
    Rule("job_desc", "contains", ("WEIGHT",), "WEIGHT"),
    Rule("job_desc", "contains", ("LINE SERVICEMAN",), "LINE SERVICEMAN"),
)

# Department of an overtime forecast job (case-sensitive, last match wins, then a job-key override).
OVERTIME_DEPARTMENT_RULES = (
    Rule("job_desc", "contains", ("Ramp",), "RAMP"),
    Rule("job_desc", "contains", ("Cleaner",), "CLEANER"),
    Rule("job_desc", "contains", ("CSR", "Customer", "Agent/Specialist"), "GS"),
    Rule("job_desc", "contains", ("Weight",), "WEIGHT"),
    Rule("job_desc", "contains", ("Line",), "LINE SERVICEMAN"),
    Rule("job_key", "equals", ("XHB900117OPSAG",), "GS"),
)

# Department names of the hours forecast file, recoded to the timecard departments.
FORECAST_DEPARTMENTS = {
    "Wt/Bal": "WEIGHT",
    "LS": "LINE SERVICEMAN",
    "Cabin": "CLEANER",
    "CSA": "GS",
    "CSR": "GS",
    "Ramp": "RAMP",
}

# Category names of the hours forecast file, recoded to the crosswalk categories.
FORECAST_CATEGORIES = {
    "Sick Hours": "Sick Leave",
    "Total Hours": "Regular Hours",
    "Cabin": "Cleaner",
}

# Categories the daily forecast keeps.
FORECAST_KEPT_CATEGORIES = ("Regular Hours", "Sick Leave", "Training", "Vacation", "Total Overtime")

# Budget measure columns and the category each becomes.
BUDGET_MEASURES = {
    "total_hours_bud": "Regular Hours",
    "total_sick_hours_bud": "Sick Leave",
    "total_vac_hours_bud": "Vacation",
    "total_training_hours_bud": "Training",
}

# Categories whose forecast is blanked in the daily report, because no forecast exists for them.
UNFORECAST_CATEGORIES = (
    "All Other", "Holiday Not Worked", "Overtime 2.0", "Overtime 1.5",
    "Holiday Worked", "Trainers", "Coaches", "Schedulers",
)

# Display labels of the daily report, applied after the mask.
REPORT_LABELS = {
    "Regular Hours": "Regular",
    "Overtime 1.5": "OT 1.5",
    "Overtime 2.0": "OT 2.0",
    "Total Overtime": "Total OT",
    "Sick Leave": "Sick",
}

# The two overtime categories and the subtotal they add up to.
OVERTIME_CATEGORIES = ("Overtime 1.5", "Overtime 2.0")
TOTAL_OVERTIME = "Total Overtime"
