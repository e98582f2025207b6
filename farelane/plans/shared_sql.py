"""DuckDB SQL expression builders shared by the `*_sql` modules."""

from __future__ import annotations


def finite_or_null_sql(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_date_sql(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    return f"""CAST(CASE
        WHEN regexp_full_match({trimmed}, '[0-9]{{1,2}}[/-][0-9]{{1,2}}[/-][1-9][0-9]{{3}}')
            THEN try_strptime({trimmed}, ['%m/%d/%Y', '%m-%d-%Y', '%d/%m/%Y', '%d-%m-%Y'])
        WHEN regexp_full_match({trimmed}, '[1-9][0-9]{{3}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN try_strptime({trimmed}, '%Y-%m-%d')
    END AS DATE)"""


def parse_strict_json_sql(expr: str) -> str:
    """Parse `expr` as strict JSON, or null if invalid. By default, DuckDB accepts NaN, Infinity and trailing commas."""
    strings_masked = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CAST(CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr} END AS JSON)"


def json_field_sql(expr: str, key: str) -> str:
    """Extract the last value for `key` (a SQL expression) from a JSON object, or null if the key is missing."""
    return f"list_reverse(json_extract({expr}, '$.*'))[list_position(list_reverse(json_keys({expr})), {key})]"


def json_string_sql(expr: str) -> str:
    return f"(CASE WHEN json_type({expr}) = 'VARCHAR' THEN json_extract_string({expr}, '$') END)"


def json_number_sql(expr: str, data_type: str = "DOUBLE") -> str:
    is_number = f"json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN TRY_CAST(CAST({expr} AS VARCHAR) AS {data_type}) END)"


def weighted_term_sql(feature_expr: str) -> str:
    """Compute the score contribution of weight row `w` for the given feature value."""
    return f"coalesce(w.weight * ({feature_expr} - w.center) / if(w.spread = 0, 1, w.spread), 0)"


def feature_value_sql(
    categorical_cols: tuple[str, ...], numeric_cols: tuple[str, ...]
) -> str:
    """Select the feature value for weight row `w` from record `r`, or null if the feature is unknown."""
    one_hot_cases = [
        f"WHEN w.feature = '{name}' AND w.category IS NOT NULL THEN if(r.{name} = w.category, 1, 0)"
        for name in categorical_cols
    ]
    numeric_cases = [
        f"WHEN w.feature = '{name}' AND w.category IS NULL THEN r.{name}"
        for name in numeric_cols
    ]
    return f"CASE WHEN w.feature = 'intercept' THEN 1 {' '.join(one_hot_cases + numeric_cases)} END"
