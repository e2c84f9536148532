"""DuckDB reference queries for the learning plans. Fitted models have none and are evaluated on accuracy instead."""

from tidegate.plans.common_sql import WITH_RAW, utc


def _metrics_sql(table: str) -> str:
    return f"""(UNPIVOT (
        SELECT job_run_id, count(*)::DOUBLE AS row_count, count(DISTINCT id) / count(*) AS distinct_id_ratio,
            sum(length(message))::BIGINT / count(*) AS mean_message_length
        FROM {table} GROUP BY job_run_id
    ) ON row_count, distinct_id_ratio, mean_message_length INTO NAME metric VALUE "value")"""


CLIPPED_BATCH_SIZE_LIMITS = f"""
WITH RECURSIVE remaining(load_date, batches, rounds, sizes) AS (
    SELECT load_date, count(*), 0, list(size)
    FROM (SELECT {utc("min(loaded_at)")}::DATE AS load_date, count(DISTINCT hashed_json)::HUGEINT AS size
          FROM raw_events GROUP BY batch_id)
    GROUP BY load_date
    UNION ALL
    SELECT load_date, batches, rounds + 1, kept
    FROM (SELECT *, [s FOR s IN sizes IF (n * s - total) * (n * s - total) <= 9 * (n * squares - total * total)] AS kept
          FROM (SELECT *, len(sizes) AS n, list_sum(sizes) AS total, list_sum([s * s FOR s IN sizes]) AS squares
                FROM remaining))
    WHERE len(kept) < n)
SELECT load_date, batches, len(sizes) AS kept_batches, rounds, list_avg(sizes) AS mean_size,
    list_stddev_pop(sizes) AS stddev_size, list_max(sizes)::BIGINT AS max_kept_size
FROM remaining QUALIFY rounds = max(rounds) OVER (PARTITION BY load_date)"""

LEARNED_AUDIT_LIMITS = f"""
SELECT job_run_id, metric, "value", seen[(len(seen) * 5 + 99) // 100] AS low,
    seen[(len(seen) * 95 + 99) // 100] AS high, "value" BETWEEN low AND high AS in_range
FROM {_metrics_sql("stg_events")}
LEFT JOIN (SELECT metric, list("value" ORDER BY "value") AS seen FROM {_metrics_sql("prod_events")} GROUP BY metric)
USING (metric)"""

INFER_CONTRACT = f"""{WITH_RAW},
types AS (SELECT key, json_type, count(*) AS n FROM raw_events JOIN members USING (data) GROUP BY key, json_type)
SELECT *, presence_ratio >= 0.9 AS is_required, null_ratio > 0.1 AS is_nullable
FROM (SELECT key AS field_name, json_type,
          sum(n) OVER same_key / (SELECT count(*) FROM raw WHERE kind = 'OBJECT') AS presence_ratio,
          sum(if(json_type = 'null', n, 0)) OVER same_key / sum(n) OVER same_key AS null_ratio,
          n / sum(n) OVER same_key AS type_ratio
      FROM types WINDOW same_key AS (PARTITION BY key)
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY json_type = 'null', n DESC, json_type) = 1)"""
