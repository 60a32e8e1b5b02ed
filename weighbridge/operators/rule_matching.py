"""Two rule matching strategies, both generating row-level SQL expressions that need no join or shuffle.

`CompiledRules` evaluates every rule in generated code, which is fastest for a manually maintained table of a few dozen
rules. `IndexedRules` uses hash lookups, so neither the plan size nor the per-row cost grows with the rule count. Both
identify a rule by its position in evaluation order, and read the columns `source_table` and `folded_COLUMN`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Protocol
from zlib import crc32

from pyspark.sql import DataFrame

from weighbridge.functions import bitsets
from weighbridge.functions.text import sql_array_literal, sql_string_literal

CONDITION_COLUMNS = ("material", "entity", "origin", "revenue_type", "rate_type")
KEEP = "keep"
DECISIONS = ("series_id", "group_name", "series")

# A suffix length large enough to cover any value, used for exact matches.
_FULL_MATCH_LENGTH = 2**31 - 1


@dataclass(frozen=True)
class Rule:
    """A classification rule, with its conditions normalized by `fold`."""

    rule_id: int
    account: str
    source_table: str
    decides: str
    conditions: Mapping[str, str]
    outcome: str | None


class RuleMatcher(Protocol):
    """Computes and interprets row signatures. A row's *signature* determines which rules it matches."""

    def signature(self) -> dict[str, str]:
        """Return the SQL expression for each signature column."""

    def may_match(self, positions: Iterable[int]) -> str:
        """Return a SQL predicate for rows with a signature that match any of these rules. Allows false positives."""

    def account_count(self) -> str:
        """Return SQL for the number of accounts whose `keep` rules match a signature."""

    def per_account(self, signature_df: DataFrame) -> DataFrame:
        """Return each row once per `account` that keeps it, with the columns required by `winner` and `matching`."""

    def winner(self, decision: str) -> str:
        """Return SQL for the position of the account's first matching rule for a decision, or null if none matches."""

    def matching(self) -> str:
        """Return SQL for the positions of all the account's matching rules."""


class CompiledRules:
    """Matches rules using a bitset signature with one bit per rule. The lowest set bit among a decision's rules wins.

    Equivalent nested CASE expressions would exceed the JVM's method size limit for compilation.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._matched = bitsets.BitsetColumns("matched", len(rules))

    def signature(self) -> dict[str, str]:
        return {
            name: self._matching(positions)
            for name, positions in self._matched.ranges.items()
        }

    def may_match(self, positions: Iterable[int]) -> str:
        return self._matched.intersects(self._matched.constant(positions))

    def account_count(self) -> str:
        keep_predicate = self._matched.intersects("candidate.keep_rules")
        return (
            f"size(filter({self._rules_by_account()}, candidate -> {keep_predicate}))"
        )

    def per_account(self, signature_df: DataFrame) -> DataFrame:
        candidates_df = signature_df.selectExpr(
            "*", f"inline({self._rules_by_account()})"
        )
        return candidates_df.filter(self._matched.intersects("keep_rules"))

    def winner(self, decision: str) -> str:
        return self._matched.least_common(f"{decision}_rules")

    def matching(self) -> str:
        positions_sql = sql_array_literal(list(range(len(self._rules))), "ARRAY<INT>")
        return f"filter({positions_sql}, place -> {self._matched.is_common('all_rules', 'place')})"

    def _matching(self, positions: range) -> str:
        """Return SQL for a bitmask of the given rules that match the row's source table and all its columns."""
        mask_sql = bitsets.word([])
        for table in sorted({self._rules[pos].source_table for pos in positions}):
            table_positions = [
                pos for pos in positions if self._rules[pos].source_table == table
            ]
            table_mask = " & ".join(
                self._let_through(column, table_positions)
                for column in CONDITION_COLUMNS
            )
            mask_sql = f"IF(source_table = {sql_string_literal(table)}, {table_mask}, {mask_sql})"
        return mask_sql

    def _let_through(self, column: str, positions: Sequence[int]) -> str:
        """Return SQL for a bitmask of the given rules whose condition on `column` is absent or satisfied.

        Identical conditions are evaluated only once.
        """
        positions_by_predicate = defaultdict(list)
        for pos in positions:
            positions_by_predicate[
                _condition_sql(column, self._rules[pos].conditions.get(column))
            ].append(pos)
        masks = [
            f"IF({predicate}, {bitsets.word(group)}, {bitsets.word([])})"
            for predicate, group in positions_by_predicate.items()
        ]
        return f"({' | '.join(masks)})"

    def _rules_by_account(self) -> str:
        """Return a SQL literal with each account's name, a bitset of all its rules and one bitset per rule kind."""
        kinds, account_structs = (KEEP, *DECISIONS), []
        for account in sorted({rule.account for rule in self._rules}):
            kind_by_pos = {
                pos: rule.decides
                for pos, rule in enumerate(self._rules)
                if rule.account == account
            }
            position_sets = [
                kind_by_pos,
                *[
                    [pos for pos in kind_by_pos if kind_by_pos[pos] == kind]
                    for kind in kinds
                ],
            ]
            account_structs.append(
                f"({sql_string_literal(account)}, {', '.join(map(self._matched.constant, position_sets))})"
            )
        fields = ", ".join(f"{kind}_rules: ARRAY<BIGINT>" for kind in ("all", *kinds))
        return f"CAST(array({', '.join(account_structs)}) AS ARRAY<STRUCT<account: STRING, {fields}>>)"


class IndexedRules:
    """Matches rules using hash indexes. The signature is the row's values, reduced to the parts that conditions test.

    Computing it takes a few compiled lookups and yields no more signatures than the rules can distinguish. Rules are
    resolved later, usually on aggregated rows: one lookup finds the accounts by their `keep` rules, and a second finds
    the rules of only those accounts. This skips the catch-all rules of thousands of other accounts.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._tables = sorted({rule.source_table for rule in rules})
        rules_by_account = defaultdict(list)
        keep_rules_by_table = {table: [] for table in self._tables}
        for pos, rule in enumerate(rules):
            rules_by_account[rule.source_table, rule.account].append((rule, pos))
        for account_index, ((table, _), account_rules) in enumerate(
            rules_by_account.items()
        ):
            keep_rules_by_table[table] += [
                (rule, account_index)
                for rule, _ in account_rules
                if rule.decides == KEEP
            ]
        self._keepers = list(rules_by_account)
        self._accounts = _ConditionIndex([[], *keep_rules_by_table.values()])
        self._places = _ConditionIndex(rules_by_account.values())

    def signature(self) -> dict[str, str]:
        table_number = f"int(array_position({sql_array_literal(self._tables, 'ARRAY<STRING>')}, source_table))"
        return {"table_number": table_number} | {
            f"known_{name}": self._known_part(name) for name in CONDITION_COLUMNS
        }

    def may_match(self, positions: Iterable[int]) -> str:
        tables = sorted({self._rules[pos].source_table for pos in positions})
        return f"array_contains({sql_array_literal(tables, 'ARRAY<STRING>')}, source_table)"

    def account_count(self) -> str:
        return f"size({self._accounts.search('table_number')})"

    def per_account(self, signature_df: DataFrame) -> DataFrame:
        accounts_sql = sql_array_literal(
            [account for _, account in self._keepers], "ARRAY<STRING>"
        )
        matched_df = signature_df.selectExpr(
            "*", f"explode({self._accounts.search('table_number')}) AS keeper"
        )
        return matched_df.selectExpr(
            "*",
            f"{accounts_sql}[keeper] AS account",
            f"{self._places.search('keeper')} AS own_rules",
        )

    def winner(self, decision: str) -> str:
        decision_flags = sql_array_literal(
            [rule.decides == decision for rule in self._rules], "ARRAY<BOOLEAN>"
        )
        return f"get(filter(own_rules, place -> {decision_flags}[place]), 0)"

    def matching(self) -> str:
        return "own_rules"

    def _known_part(self, column: str) -> str:
        """Return SQL that reduces a column's value to the part that the rules test.

        An exact match is kept whole. Any other value becomes its longest matching suffix, prefixed with a sentinel
        character that appears in no condition.
        """
        conditions = {
            rule.conditions[column] for rule in self._rules if column in rule.conditions
        }
        if not conditions:
            return sql_string_literal(None)
        value = f"folded_{column}"
        used_chars = set("".join(conditions))
        suffixes_by_length = defaultdict(list)
        sentinel = sql_string_literal(
            next(char for char in map(chr, count(1)) if char not in used_chars)
        )
        for pattern in conditions:
            suffixes_by_length[
                len(pattern) - 1 if pattern.startswith("%") else _FULL_MATCH_LENGTH
            ].append(pattern.removeprefix("%"))
        branches = [
            f"WHEN {value} IS NULL OR {_membership_sql(value, suffixes_by_length.pop(_FULL_MATCH_LENGTH, []))} THEN {value}"
        ]
        for length, suffixes in sorted(suffixes_by_length.items(), reverse=True):
            suffix_sql = f"right({value}, {length})"
            branches.append(
                f"WHEN {_membership_sql(suffix_sql, suffixes)} THEN concat({sentinel}, {suffix_sql})"
            )
        return f"CASE {' '.join(branches)} ELSE {sentinel} END"


class _ConditionIndex:
    """Indexes groups of (rule, result id) pairs for tuple space search (Srinivasan, Suri and Varghese, 1999).

    A rule's *shape* is the suffix length it tests in each column. Rules with the same shape differ only in the expected
    suffixes, so each row needs one lookup per shape, keyed by its own suffixes. The hash table is a single SQL literal.
    """

    def __init__(self, groups: Iterable[Sequence[tuple[Rule, int]]]) -> None:
        result_ids_by_key = defaultdict(list)
        self._shapes = []
        for group in groups:
            tags_by_shape = {}
            for rule, result_id in group:
                conditions = [
                    (name, rule.conditions[name])
                    for name in CONDITION_COLUMNS
                    if name in rule.conditions
                ]
                shape = tuple(
                    (
                        name,
                        (
                            len(pattern) - 1
                            if pattern.startswith("%")
                            else _FULL_MATCH_LENGTH
                        ),
                    )
                    for name, pattern in conditions
                )
                tag = tags_by_shape.setdefault(
                    shape, f"{len(self._shapes)}.{len(tags_by_shape)}"
                )
                suffixes = [pattern.removeprefix("%") for _, pattern in conditions]
                result_ids_by_key[
                    tag + "".join(f":{len(suffix)}:{suffix}" for suffix in suffixes)
                ].append(result_id)
            self._shapes.append(
                [{"tag": tag, **dict(shape)} for shape, tag in tags_by_shape.items()]
            )
        self._buckets = [
            {key: result_ids_by_key[key] for key in bucket}
            for bucket in _build_hash_buckets(result_ids_by_key)
        ]

    def search(self, group_index_sql: str) -> str:
        """Return SQL for the distinct result ids, in ascending order, of the rules a row matches in the given group."""
        length_fields = ", ".join(f"{name}: INT" for name in CONDITION_COLUMNS)
        shapes_sql = sql_array_literal(
            self._shapes, f"ARRAY<ARRAY<STRUCT<tag: STRING, {length_fields}>>>"
        )
        suffixes = {
            name: f"right(known_{name}, shape.{name})" for name in CONDITION_COLUMNS
        }
        key_parts = [
            f"IF(shape.{name} IS NULL, '', concat(':', length({suffix}), ':', {suffix}))"
            for name, suffix in suffixes.items()
        ]
        keys_sql = f"transform({shapes_sql}[{group_index_sql}], shape -> concat(shape.tag, {', '.join(key_parts)}))"
        buckets_sql = sql_array_literal(self._buckets, "ARRAY<MAP<STRING, ARRAY<INT>>>")
        lookup_sql = f"try_element_at({buckets_sql}[{_bucket_index_sql('key', len(self._buckets))}], key)"
        return f"sort_array(array_distinct(flatten(transform({keys_sql}, key -> coalesce({lookup_sql}, array())))))"


def _build_hash_buckets(keys: Collection[str]) -> list[list[str]]:
    """Distribute keys into hash buckets, since Spark searches a literal map or array with a linear scan."""
    buckets = [[] for _ in range(len(keys) // 2 + 1)]
    for key in sorted(keys):
        buckets[crc32(key.encode()) % len(buckets)].append(key)
    return buckets


def _bucket_index_sql(key_sql: str, n_buckets: int) -> str:
    return f"int(crc32(binary({key_sql})) % {n_buckets})"


def _membership_sql(key_sql: str, keys: Collection[str]) -> str:
    buckets = _build_hash_buckets(keys)
    return f"array_contains({sql_array_literal(buckets, 'ARRAY<ARRAY<STRING>>')}[{_bucket_index_sql(key_sql, len(buckets))}], {key_sql})"


def _condition_sql(column: str, condition: str | None) -> str:
    if condition is None:
        return "true"
    if condition.startswith("%"):
        return f"endswith(folded_{column}, {sql_string_literal(condition[1:])})"
    return f"folded_{column} = {sql_string_literal(condition)}"
