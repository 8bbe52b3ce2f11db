"""Rule files: JSON objects whose key order is match priority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_SCHEMA = "rule_set string, priority bigint, pattern string, item bigint, value string"


def load_rules(rule_files: DataFrame) -> DataFrame:
    """One row per rule key and list element, in the file's key order.

    rule_set is the file name without folder and ``.json``; priority the
    0-based key position in the text; a string value gives item 0, a list
    one row per element with its 0-based position; an empty list no row.
    """
    named = rule_files.select(
        F.regexp_replace(F.substring_index("file_name", "/", -1), r"\.json$", "").alias("rule_set"),
        F.json_object_keys("content").alias("keys"),
        F.from_json("content", "map<string,variant>").alias("kv"),
    )
    keyed = named.select("rule_set", "kv", F.posexplode("keys").alias("priority", "pattern"))
    valued = keyed.select(
        "rule_set", F.col("priority").cast("bigint").alias("priority"), "pattern",
        F.try_element_at("kv", F.col("pattern")).alias("v"),
    )
    is_list = F.expr("schema_of_variant(v)").startswith("ARRAY")
    items = F.when(is_list, F.expr("try_variant_get(v, '$', 'array<string>')")) \
        .otherwise(F.array(F.expr("try_variant_get(v, '$', 'string')")))
    return valued.select("rule_set", "priority", "pattern", F.posexplode(items).alias("item", "value")) \
        .select("rule_set", "priority", "pattern", F.col("item").cast("bigint").alias("item"), "value")


def rule_pairs(rules: DataFrame, rule_set: str) -> list[tuple[str, str]]:
    """Ordered ``(pattern, value)`` pairs of one string-valued rule set."""
    subset = rules.where(F.col("rule_set") == rule_set).select("priority", "pattern", "value")
    rows = subset.collect()
    rows.sort(key=lambda r: r["priority"])
    return [(r["pattern"], r["value"]) for r in rows]


def department_table(rules: DataFrame) -> DataFrame:
    """``(course, department)`` bridge rows from the departments rule set."""
    return rules.where(F.col("rule_set") == "departments") \
        .select(F.col("pattern").alias("course"), F.col("value").alias("department"))


class RuleBook:
    """The string-valued rule sets, ordered and ready to inline in expressions."""

    def __init__(self, questions: dict[str, str], courses: list[tuple[str, str]],
                 roles: list[tuple[str, str]], aliases: list[tuple[str, str]]):
        self.questions = questions
        self.courses = courses
        self.roles = roles
        self.aliases = aliases

    @classmethod
    def from_rules(cls, rules: DataFrame) -> "RuleBook":
        wanted = ["question_map", "course_rules", "role_rules", "domain_aliases"]
        subset = rules.where(F.col("rule_set").isin(wanted)).select("rule_set", "priority", "pattern", "value")
        rows = subset.collect()
        rows.sort(key=lambda r: (r["rule_set"], r["priority"]))
        by_set: dict[str, list[tuple[str, str]]] = {k: [] for k in wanted}
        for r in rows:
            by_set[r["rule_set"]].append((r["pattern"], r["value"]))
        return cls(dict(by_set["question_map"]), by_set["course_rules"], by_set["role_rules"],
                   by_set["domain_aliases"])

    def question_type(self, question_id):
        """Answer type of a question id, null for an unknown id."""
        if not self.questions:
            return F.lit(None).cast("string")
        pairs = []
        for k, v in self.questions.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.try_element_at(F.create_map(*pairs), question_id)

    def apply_aliases(self, c):
        """Each (old, new) pair in file order as a literal, case-sensitive replacement."""
        for old, new in self.aliases:
            c = F.replace(c, F.lit(old), F.lit(new))
        return c
