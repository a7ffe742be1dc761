-- The standard reports over the published tables, in Spark SQL.
-- Windows and joins are split so finely that no task gets a whole product, day or test time.

-- name: result_totals (intermediate)
-- One scan of the results gives a row for each product and a row for each instrument.
SELECT grouping(product) = 0 AS by_product, product, instrument_id, count(*) AS result_count,
       avg(assay_result_pct) AS mean_assay_pct, count_if(is_oos) AS oos_results, count_if(is_oot) AS oot_results,
       count_if(is_oos OR is_oot) AS flagged_results
FROM analysed_results
GROUP BY GROUPING SETS (product, instrument_id);

-- name: product_flag_rates
-- The rate is rounded in integer arithmetic, so that exact halves go up.
SELECT product, result_count AS total_results, oos_results,
       ((20000 * oos_results + result_count) DIV (2 * result_count)) / 100 AS oos_rate_pct, oot_results
FROM result_totals
WHERE by_product;

-- name: investigation_list
-- A rank adds up the tests of earlier days, of earlier minutes that day and of earlier times that minute.
-- Most tests are dated midnight, so every count and join is also split by a salt.
-- The three levels are joined with <=>. With =, each would get null filters of its own, and so a scan of its own.
WITH flagged AS (
    SELECT * EXCEPT (min_assay_pct, max_assay_pct, result_count), pmod(xxhash64(product, batch_id), 256) AS salt
    FROM batch_summary
    WHERE oos_count + oot_count > 0
),
counts AS (
    SELECT to_date(test_date) AS test_day, 60 * hour(test_date) + minute(test_date) AS test_minute, test_date, salt,
           count(*) AS tests
    FROM flagged
    GROUP BY test_date, salt
),
instants AS (
    SELECT *, sum(tests) OVER (PARTITION BY test_day, test_minute ORDER BY test_date)
           - sum(tests) OVER (PARTITION BY test_day, test_minute, test_date) AS earlier_that_minute
    FROM counts
),
minutes AS (
    SELECT test_day, test_minute, salt, sum(sum(tests)) OVER (PARTITION BY test_day ORDER BY test_minute)
           - sum(sum(tests)) OVER (PARTITION BY test_day, test_minute) AS earlier_that_day
    FROM counts
    GROUP BY test_day, test_minute, salt
),
days AS (
    SELECT test_day, salt, sum(sum(tests)) OVER (ORDER BY test_day)
           - sum(sum(tests)) OVER (PARTITION BY test_day) AS on_earlier_days
    FROM counts
    GROUP BY test_day, salt
),
ranks AS (
    SELECT test_date, i.salt, 1 + on_earlier_days + earlier_that_day + earlier_that_minute AS date_rank
    FROM instants i
    JOIN minutes m ON m.test_day <=> i.test_day AND m.test_minute <=> i.test_minute AND m.salt <=> i.salt
    JOIN days d ON d.test_day <=> i.test_day AND d.salt <=> i.salt
)
SELECT flagged.* EXCEPT (salt), date_rank
FROM flagged
JOIN ranks ON ranks.test_date = flagged.test_date AND ranks.salt = flagged.salt
ORDER BY date_rank, product, batch_id;

-- name: batch_drift
-- The tests are cut into ordered blocks of even size. The first test of a block finds the one before it in an
-- extra window, which holds only the first and last tests of all blocks.
WITH ranged AS (
    SELECT /*+ REPARTITION_BY_RANGE(product, test_date, batch_id) */ product, batch_id, test_date, mean_assay_pct
    FROM batch_summary
),
in_blocks AS (
    SELECT *, lag(mean_assay_pct) OVER in_block AS previous_in_block,
           lag(batch_id) OVER in_block IS NULL OR lead(batch_id) OVER in_block IS NULL AS at_border
    FROM (SELECT *, spark_partition_id() AS block FROM ranged)
    WINDOW in_block AS (PARTITION BY product, block ORDER BY test_date, batch_id)
),
compared AS (
    SELECT product, batch_id, test_date, mean_assay_pct,
           coalesce(previous_in_block, lag(mean_assay_pct) OVER across_blocks) AS previous_batch_mean
    FROM in_blocks
    WINDOW across_blocks AS (PARTITION BY product, if(at_border, -1, block) ORDER BY test_date, batch_id)
)
SELECT *, round(round(mean_assay_pct - previous_batch_mean, 9), 3) AS change_from_previous
FROM compared
ORDER BY product, test_date, batch_id;

-- name: instrument_signal
-- Ranks are worked out per distinct flag count, of which n flags allow only about the square root of 2n.
WITH instruments AS (
    SELECT instrument_id, result_count, round(round(mean_assay_pct, 9), 3) AS mean_assay_pct, flagged_results
    FROM result_totals
    WHERE NOT by_product
),
ranks AS (
    SELECT flagged_results, 1 + sum(count(*)) OVER (ORDER BY flagged_results DESC) - count(*) AS flag_rank
    FROM instruments
    GROUP BY flagged_results
)
SELECT instruments.*, flag_rank
FROM instruments
JOIN ranks ON ranks.flagged_results = instruments.flagged_results
ORDER BY flag_rank, instrument_id NULLS LAST;
