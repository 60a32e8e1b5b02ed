"""Classify source rows into accounts and leaf series using the `series_rules` table.

A rule matches a row of its source table if all its conditions hold, ignoring case and trailing spaces; a leading
`%` means "ends with", and a null value never satisfies a condition. An account keeps a row if one of its `keep` rules
matches. The id and the two labels are then assigned independently, each by the first matching rule, so an unexpected
row can end up with no id, or with labels that are inconsistent with its id.

Rows are never joined to the rules. A row's *signature* determines which rules it matches, and is computed by
evaluating every rule or, for large rule sets, through an index. Rows with equal signatures are classified identically,
so they can be aggregated first and only the much smaller result classified.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import ColumnOrName
from weighbridge.functions.text import fold, sql_array_literal, sql_string_literal
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.rule_matching import (
    CONDITION_COLUMNS,
    DECISIONS,
    CompiledRules,
    IndexedRules,
    RuleMatcher,
    Rule,
)
from weighbridge.sources.scratch import stage

OWN_REVENUE_TYPE = "=revenue_type"

# Larger rule sets may exceed the JVM's method size limit for compilation, so they are indexed. Results are identical.
MAX_COMPILED_RULES = 126


class RuleSet:
    """A set of classification rules for the rows returned by `actuals.source_rows`."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.rules = sorted(rules, key=lambda rule: (rule.source_table, rule.rule_id))
        self.accounts = sorted({rule.account for rule in self.rules})
        self.source_tables = sorted({rule.source_table for rule in self.rules})
        self._matcher: RuleMatcher = (
            IndexedRules if len(self.rules) > MAX_COMPILED_RULES else CompiledRules
        )(self.rules)
        self._signature = self._matcher.signature()
        self.signature_columns = [*self._signature, "own_label"]

    @classmethod
    def from_table(cls, series_rules: DataFrame) -> RuleSet:
        """Load rules from a manually maintained table. Conditions are normalized in Spark, exactly like the rows."""
        normalized_df = series_rules.withColumns(
            {name: fold(name) for name in CONDITION_COLUMNS}
        )
        rules = []
        for row in normalized_df.collect():
            conditions = {
                name: row[name] for name in CONDITION_COLUMNS if row[name] is not None
            }
            rules.append(
                Rule(
                    row.rule_id,
                    row.account,
                    row.source_table,
                    row.decides,
                    conditions,
                    row.outcome,
                )
            )
        return cls(rules)

    @property
    def has_fixed_ids(self) -> bool:
        """Whether no series id is derived from the data, so the number of leaves is bounded by the number of rules."""
        return not any(
            rule.decides == "series_id" and rule.outcome == OWN_REVENUE_TYPE
            for rule in self.rules
        )

    @property
    def fingerprint(self) -> str:
        """A digest that changes whenever a rule changes."""
        return sha256(repr(self.rules).encode()).hexdigest()

    def only(self, *accounts: str) -> RuleSet:
        """Return the rules of the given accounts. Columns they don't test can then be pruned from the scan."""
        return RuleSet(rule for rule in self.rules if rule.account in accounts)

    def classify(self, df: DataFrame) -> DataFrame:
        """Return each row once per account that keeps it, with `account`, `series_id`, both labels and `id_rule`.

        Index lookups are too slow to run per row, so they run once per distinct signature and the results are joined
        back. This takes an extra scan of the tested columns, and the input must not change between the two scans.
        """
        signature_df = self._sign(df)
        if isinstance(self._matcher, CompiledRules):
            return self.place(signature_df)
        distinct_signatures_df = stage(
            signature_df.select(*self.signature_columns).distinct(), "signatures"
        )
        classified_df = self.place(
            distinct_signatures_df.withColumn("signature", F.struct("*"))
        )
        lookup_df = stage(
            classified_df.select(
                "signature.*", *classified_df.drop("signature").columns
            ),
            "placements",
        )
        return null_safe_join(
            signature_df, lookup_df, self.signature_columns, "inner"
        ).drop(*self.signature_columns)

    def totals(
        self, df: DataFrame, by: Sequence[ColumnOrName], *aggregates: Column
    ) -> DataFrame:
        """Aggregate per `by` and signature, as input for `place`, `matches` or `account_count`."""
        return self._sign(df).groupBy(*by, *self.signature_columns).agg(*aggregates)

    def place(self, totals: DataFrame) -> DataFrame:
        """Classify totals as `classify` does rows. Several totals can map to one leaf, so re-aggregate the result."""
        outcomes_sql = sql_array_literal(
            [rule.outcome for rule in self.rules], "ARRAY<STRING>"
        )
        first_match_exprs = [
            f"{self._matcher.winner(name)} AS {name}_rule" for name in DECISIONS
        ]
        matched_df = self._matcher.per_account(totals).selectExpr(
            "*", f"{outcomes_sql} AS outcomes", *first_match_exprs
        )
        return matched_df.selectExpr(
            *[name for name in totals.columns if name not in self.signature_columns],
            "account",
            *[
                f"{_label_sql(f'outcomes[{name}_rule]')} AS {name}"
                for name in DECISIONS
            ],
            f"{self._rule_ids()}[series_id_rule] AS id_rule",
        )

    def matches(self, totals: DataFrame) -> DataFrame:
        """Return each total once per matching `rule_id` of the accounts that keep its rows."""
        rule_ids_sql = (
            f"transform({self._matcher.matching()}, place -> {self._rule_ids()}[place])"
        )
        return self._matcher.per_account(totals).selectExpr(
            *totals.columns, f"explode({rule_ids_sql}) AS rule_id"
        )

    def account_count(self) -> Column:
        """Return the number of accounts whose `keep` rules match each row of `totals`."""
        return F.expr(self._matcher.account_count())

    def _sign(self, df: DataFrame) -> DataFrame:
        """Add the signature columns, including the revenue type only where a matching rule may pass it through."""
        passthrough_positions = [
            pos
            for pos, rule in enumerate(self.rules)
            if rule.outcome == OWN_REVENUE_TYPE
        ]
        return (
            df.withColumns({f"folded_{name}": fold(name) for name in CONDITION_COLUMNS})
            .selectExpr(
                *df.columns,
                *[f"{expr} AS {name}" for name, expr in self._signature.items()],
            )
            .selectExpr(
                "*",
                f"IF({self._matcher.may_match(passthrough_positions)}, rtrim(revenue_type), NULL) AS own_label",
            )
        )

    def _rule_ids(self) -> str:
        return sql_array_literal([rule.rule_id for rule in self.rules], "ARRAY<BIGINT>")


def _label_sql(outcome: str) -> str:
    return (
        f"IF({outcome} = {sql_string_literal(OWN_REVENUE_TYPE)}, own_label, {outcome})"
    )
