"""Definition, configuration and evaluation of the warehouse data quality tests."""

import logging
import re
import tomllib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.text import UNKNOWN
from promolens.operators import checks
from promolens.operators.joins import lookup
from promolens.operators.reshape import union_by_name
from promolens.plans.conversion import MART_KEY
from promolens.plans.model import STAGING_VIEWS, TABLES, Model
from promolens.plans.staging import (
    CUSTOMER_STATUSES,
    RISK_SEGMENTS,
    TRANSACTION_STATUSES,
)
from promolens.session import run_concurrently
from promolens.sources.feeds import feed_key

log = logging.getLogger(__name__)

SEVERITIES = ("warn", "error")
FAILURE_STATUSES = ("error", "invalid")

_RELATIONS = (*STAGING_VIEWS.values(), *TABLES)
# Config keys required by each rule.
_REQUIRED_KEYS_BY_RULE = {
    "unique": {"relation", "column"},
    "not_null": {"relation", "column"},
    "accepted_values": {"relation", "column", "allowed"},
    "relationship": {"relation", "column", "parent"},
    "query": {"query"},
}


class DeclarationError(ValueError):
    """Raised when a test definition or severity override is invalid."""


@dataclass(frozen=True)
class DataTest:
    """A column rule on a relation, or a custom query. A violation is reported (warn) or fails the run (error)."""

    relation: str | None
    columns: Sequence[str]
    rule: str
    severity: str = "error"
    allowed: Sequence[object] = ()
    parent: str | None = None
    parent_column: str | None = None
    query: str | None = None
    label: str | None = None

    @property
    def name(self) -> str:
        """The test name used in reports and configuration."""
        return self.label or f"{self.relation}.{'+'.join(self.columns)}.{self.rule}"

    def violations(self, model: Model) -> DataFrame:
        """Return the rows or values that violate the rule."""
        if self.rule == "query":
            return _run_query(model, self.query)
        df, column = model[self.relation], self.columns[0]
        match self.rule:
            case "unique" if len(self.columns) > 1:
                return checks.find_duplicate_keys(df, self.columns)
            case "unique":
                return checks.find_duplicate_values(df, column)
            case "not_null":
                return checks.find_null_rows(df, column)
            case "accepted_values":
                return checks.find_disallowed_values(df, column, self.allowed)
            case "relationship":
                return checks.orphan_rows(
                    df, column, model[self.parent], self.parent_column
                )
        raise DeclarationError(f"Unknown rule {self.rule}")

    def flaw(self, model: Model) -> str | None:
        """Return an error message if the test's query, relations or columns cannot be resolved, else None."""
        if self.rule == "query":
            try:
                _run_query(model, self.query)
            except AnalysisException as error:
                return str(error).partition(";")[0]
            return None
        column_refs = [(self.relation, column) for column in self.columns]
        column_refs += (
            [(self.parent, self.parent_column or self.columns[0])]
            if self.parent
            else []
        )
        for relation, column in column_refs:
            if relation not in _RELATIONS or column not in model[relation].columns:
                return f"There is no {relation}.{column}"
        return None


def _run_query(model: Model, query: str) -> DataFrame:
    """Run a custom query, resolving relation names against ``model`` instead of the catalog."""
    referenced = {
        relation: model[relation]
        for relation in _RELATIONS
        if re.search(rf"(?i)\b{relation}\b", query)
    }
    body = query.strip().removesuffix(";")
    if not referenced:
        return model.spark.sql(f"SELECT * FROM ({body}\n)")
    ctes = ", ".join(
        f"{relation} AS (SELECT * FROM {{{relation}}})" for relation in referenced
    )
    return model.spark.sql(
        f"WITH {ctes} SELECT * FROM ({body.replace('{', '{{').replace('}', '}}')}\n)",
        **referenced,
    )


class Grade(NamedTuple):
    """The result of one data test. ``violations`` is None for an invalid test."""

    check_name: str
    severity: str
    violations: int | None
    status: str


TEST_RESULT_SCHEMA = (
    "check_name string, severity string, violations bigint, status string"
)

_PRIMARY_KEYS = {view: feed_key(feed) for feed, view in STAGING_VIEWS.items()} | {
    "dim_customer": "customer_id",
    "dim_merchant": "merchant_id",
    "fact_transaction": "transaction_id",
    "fact_campaign_event": "event_id",
}

# Relationship tests only warn: parent records often arrive late, and the fact tables already flag orphan rows.
DEFAULT_SUITE = (
    *[
        DataTest(relation, (key,), rule)
        for relation, key in _PRIMARY_KEYS.items()
        for rule in ("unique", "not_null")
    ],
    DataTest(
        "stg_customers",
        ("customer_status",),
        "accepted_values",
        allowed=(*CUSTOMER_STATUSES, UNKNOWN),
    ),
    DataTest(
        "stg_customers",
        ("risk_segment",),
        "accepted_values",
        allowed=(*RISK_SEGMENTS, UNKNOWN),
    ),
    DataTest(
        "stg_transactions",
        ("transaction_status",),
        "accepted_values",
        allowed=(*TRANSACTION_STATUSES, UNKNOWN),
    ),
    DataTest(
        "fact_transaction",
        ("customer_id",),
        "relationship",
        "warn",
        parent="dim_customer",
    ),
    DataTest(
        "fact_transaction",
        ("merchant_id",),
        "relationship",
        "warn",
        parent="dim_merchant",
    ),
    DataTest(
        "fact_campaign_event",
        ("campaign_id",),
        "relationship",
        "warn",
        parent="stg_campaigns",
    ),
    *[
        DataTest("mart_campaign_conversion", (column,), "not_null")
        for column in MART_KEY
    ],
    DataTest("mart_campaign_conversion", MART_KEY, "unique"),
)


def override_severities(
    severities: Mapping[str, str], suite: Sequence[DataTest] = DEFAULT_SUITE
) -> list[DataTest]:
    """Return the suite with severity overrides applied. Unknown test names or severities raise an error."""
    unknown = (severities.keys() - {test.name for test in suite}) | (
        set(severities.values()) - set(SEVERITIES)
    )
    if unknown:
        raise DeclarationError(
            f"Unknown tests or severities: {', '.join(sorted(unknown))}"
        )
    return [
        replace(test, severity=severities.get(test.name, test.severity))
        for test in suite
    ]


def parse_data_tests(text: str) -> list[DataTest]:
    """Parse tests from TOML (see ``example_tests.toml``). Unknown rules, keys or severities raise an error."""
    try:
        definitions = tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise DeclarationError(f"The tests are not valid TOML: {error}") from error
    return [
        _parse_data_test(name, definition) for name, definition in definitions.items()
    ]


def _parse_data_test(name: str, definition: object) -> DataTest:
    config = {"rule": "query", "severity": "error"} | (
        definition if isinstance(definition, dict) else {}
    )
    if (
        config["rule"] not in _REQUIRED_KEYS_BY_RULE
        or config["severity"] not in SEVERITIES
    ):
        raise DeclarationError(f"{name} has an unknown rule or severity")
    if (
        config.keys() - {"rule", "severity", "parent_column"}
        != _REQUIRED_KEYS_BY_RULE[config["rule"]]
    ):
        raise DeclarationError(
            f"{name} must declare just {', '.join(sorted(_REQUIRED_KEYS_BY_RULE[config['rule']]))}"
        )
    column = config.pop("column", [])
    columns = [column] if isinstance(column, str) else column
    if (
        config["rule"] != "query"
        and len(columns) != 1
        and not (columns and config["rule"] == "unique")
    ):
        raise DeclarationError(f"{name} must name one column")
    return DataTest(config.pop("relation", None), columns, label=name, **config)


def evaluate_tests(
    model: Model, tests: Sequence[DataTest] = DEFAULT_SUITE
) -> list[Grade]:
    """Count violations for ``tests``, evaluating all rules on a relation in a single scan."""
    tests_by_relation, actions = defaultdict(list), []
    for test in tests:
        if validation_error := test.flaw(model):
            log.error("%s is invalid: %s", test.name, validation_error)
        elif test.rule == "query":
            actions.append(
                lambda test=test: [(test.name, test.violations(model).count())]
            )
        else:
            tests_by_relation[test.relation].append(test)
    actions += [
        lambda rules=rules: count_violations(model, rules).collect()
        for rules in tests_by_relation.values()
    ]
    counts = {test.name: 0 for test in chain(*tests_by_relation.values())} | dict(
        chain(*run_concurrently(model.spark, actions))
    )
    statuses = {None: "invalid", 0: "pass"}
    return [
        Grade(
            test.name,
            test.severity,
            counts.get(test.name),
            statuses.get(counts.get(test.name), test.severity),
        )
        for test in tests
    ]


def count_violations(model: Model, tests: Sequence[DataTest]) -> DataFrame:
    """Return the name and violation count of each violated test. All ``tests`` must target the same relation.

    Each row is exploded into at most one value to check per test. Values are aggregated first, so a
    relationship test joins each distinct key only once, regardless of how many rows contain it.
    """

    def is_rule(*rules: str) -> Column:
        return F.col("test").isin(
            [index for index, test in enumerate(tests) if test.rule in rules]
        )

    values = model[tests[0].relation].select(
        F.posexplode(F.array(*map(_rule_value_expr, tests))).alias("test", "value")
    )
    candidates = (
        values.dropna()
        .groupBy("test", "value")
        .count()
        .filter(~is_rule("unique") | (F.col("count") > 1))
    )
    parent_key_dfs = [
        model[test.parent].select(
            F.lit(index), F.col(test.parent_column or test.columns[0]).cast("string")
        )
        for index, test in enumerate(tests)
        if test.rule == "relationship"
    ]
    if parent_key_dfs:
        parent_keys = union_by_name(df.toDF("test", "value") for df in parent_key_dfs)
        candidates = lookup(candidates, parent_keys, parent_keys.columns, "left_anti")
    violations = F.when(is_rule("not_null", "relationship"), F.col("count")).otherwise(
        1
    )
    check_name = F.lit([test.name for test in tests])[F.col("test")]
    return candidates.groupBy(check_name.alias("check_name")).agg(
        F.sum(violations).alias("violations")
    )


def _rule_value_expr(test: DataTest) -> Column:
    column, *other_columns = (F.col(name) for name in test.columns)
    match test.rule:
        case "not_null":
            return F.when(column.isNull(), "")
        case "accepted_values":
            return F.when(~column.isin(*test.allowed), column.cast("string"))
        case "unique" if other_columns:
            return F.to_json(
                F.array(
                    *[
                        key_column.cast("string")
                        for key_column in (column, *other_columns)
                    ]
                )
            )
        case "unique" | "relationship":
            return column.cast("string")
    raise DeclarationError(f"Unknown rule {test.rule}")


def require_passing(results: Iterable[Grade]) -> None:
    """Raise :class:`DataQualityError` if an error-level test failed or a test is invalid."""
    if failed := [
        result.check_name for result in results if result.status in FAILURE_STATUSES
    ]:
        raise checks.DataQualityError(f"Failed tests: {', '.join(failed)}")


def format_status_summary(statuses: Iterable[str]) -> str:
    """Format a run's status counts as one line. A built relation counts as a pass, an invalid test as an error."""
    statuses = [
        {"success": "pass", "invalid": "error"}.get(status, status)
        for status in statuses
    ]
    return ", ".join(
        f"{statuses.count(status)} {status}"
        for status in ("pass", "warn", "error", "skipped")
    )
