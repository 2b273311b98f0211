"""The business questions as Spark SQL over the registered gold tables.

`{db}` is the catalog database the lake is registered in. Ties are broken by
the group keys so every answer is repeatable.
"""

from __future__ import annotations

TOP_DELAYED_AIRLINES = """
SELECT airline, avg_arr_delay, total_flights FROM {db}.avg_delay_by_airline
ORDER BY avg_arr_delay DESC NULLS LAST, airline LIMIT 5"""

TOP_CANCELLING_AIRLINES = """
SELECT airline, cancellation_rate_pct, total_flights FROM {db}.cancellation_by_airline
ORDER BY cancellation_rate_pct DESC NULLS LAST, airline LIMIT 5"""

RANKED_DELAY_CAUSES = """
SELECT delay_cause, total_delay_minutes FROM {db}.delay_cause_breakdown
ORDER BY total_delay_minutes DESC NULLS LAST, delay_cause"""

WORST_ROUTES = """
SELECT origin, dest, avg_arr_delay, total_flights FROM {db}.most_delayed_routes
ORDER BY avg_arr_delay DESC NULLS LAST, origin, dest LIMIT 5"""

WORST_MONTHS = """
SELECT month, avg_arr_delay, avg_dep_delay, total_flights FROM {db}.monthly_delay_trend
ORDER BY avg_arr_delay DESC NULLS LAST, month"""

# One flight day of silver through its partition columns; only that folder is read.
ONE_DAY_OF_SILVER = """
SELECT * FROM {db}.silver_flights WHERE year = {year} AND month = {month} AND day = {day}"""

BUSINESS_QUESTIONS = {
    "top_delayed_airlines": TOP_DELAYED_AIRLINES,
    "top_cancelling_airlines": TOP_CANCELLING_AIRLINES,
    "ranked_delay_causes": RANKED_DELAY_CAUSES,
    "worst_routes": WORST_ROUTES,
    "worst_months": WORST_MONTHS,
}
