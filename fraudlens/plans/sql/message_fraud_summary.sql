-- Fraud summary by label and source straight from the message log.
WITH m AS (
    SELECT partition_no, msg_offset, publish_ts, value,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM message_log
), k AS (
    SELECT partition_no, msg_offset, publish_ts, value, j,
           json_type(j, '$."Time"') AS k_Time,
           json_type(j, '$."Amount"') AS k_card_amount,
           json_type(j, '$."Class"') AS k_Class,
           json_type(j, '$."step"') AS k_step,
           json_type(j, '$."amount"') AS k_bank_amount,
           json_type(j, '$."bank_amount"') AS k_bank_amount_alias,
           json_type(j, '$."isFraud"') AS k_isFraud,
           json_type(j, '$."data_source"') AS k_data_source
    FROM m
), v AS (
    SELECT partition_no, msg_offset,
           CASE WHEN k_Time IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."Time"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."Time"') AS DOUBLE) END AS "Time",
           CASE WHEN k_card_amount IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."Amount"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."Amount"') AS DOUBLE) END AS "card_amount",
           CASE WHEN k_Class IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) AS INTEGER) END AS "Class",
           CASE WHEN k_step IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) AS INTEGER) END AS "step",
           CASE WHEN k_bank_amount IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."amount"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."amount"') AS DOUBLE) END AS "bank_amount",
           CASE WHEN k_bank_amount_alias IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."bank_amount"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."bank_amount"') AS DOUBLE) END AS "bank_amount_alias",
           CASE WHEN k_isFraud IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) AS INTEGER) END AS "isFraud",
           CASE WHEN k_data_source = 'VARCHAR' THEN json_extract_string(j, '$."data_source"') END AS "data_source"
    FROM k
), c AS (
    SELECT coalesce("Time", CAST(step AS DOUBLE), 0.0::DOUBLE) AS transaction_time,
           coalesce(card_amount, bank_amount, bank_amount_alias, 0.0::DOUBLE) AS transaction_amount,
           coalesce("Class", "isFraud", 0) AS is_fraud,
           data_source
    FROM v
)
SELECT is_fraud, data_source, count(*) AS transaction_count,
       sum(transaction_amount) AS total_amount,
       sum(transaction_amount) / count(*) AS avg_amount,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount
FROM c
GROUP BY is_fraud, data_source
