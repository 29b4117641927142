"""Reference SQL (DuckDB dialect) for comparing result files."""

from __future__ import annotations

# Unicode whitespace stripped at both ends of a line before spaces are deleted (RE2 class).
SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def normal_form(col: str) -> str:
    """SQL: ``col`` with outer Unicode whitespace stripped, then every space deleted."""
    return f"replace(regexp_replace({col}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g'), ' ', '')"


COMPARE_RESULTS_SQL = f"""WITH e AS (SELECT file_name, line_no, min(line) AS expected FROM answer_lines GROUP BY ALL),
a AS (SELECT file_name, line_no, min(line) AS actual FROM attempt_lines GROUP BY ALL)
SELECT file_name, line_no, expected, actual,
       CASE WHEN expected IS NULL THEN 'extra' WHEN actual IS NULL THEN 'missing'
            WHEN {normal_form('expected')} = {normal_form('actual')} THEN 'match' ELSE 'different' END AS status
FROM e FULL OUTER JOIN a USING (file_name, line_no)"""

RESULT_VERDICTS_SQL = f"""WITH c AS ({COMPARE_RESULTS_SQL})
SELECT file_name, count(expected) AS n_expected, count(actual) AS n_actual,
       count(*) FILTER (WHERE status <> 'match') = 0 AND count(expected) = count(actual) AS passed,
       min(line_no) FILTER (WHERE status <> 'match') AS first_difference
FROM c GROUP BY file_name"""

# Jobs whose result SQL can state exactly, by job name.
ORACLE_SQL = {
    "compare_results": COMPARE_RESULTS_SQL,
    "result_verdicts": RESULT_VERDICTS_SQL,
}
