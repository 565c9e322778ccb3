-- Messages that could not be read cleanly, with the reason.
WITH m AS (
    SELECT partition_no, msg_offset, publish_ts, value,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM message_log
), k AS (
    SELECT partition_no, msg_offset, publish_ts, value, j,
           json_type(j, '$."Time"') AS k_Time,
           json_type(j, '$."V1"') AS k_V1,
           json_type(j, '$."V2"') AS k_V2,
           json_type(j, '$."V3"') AS k_V3,
           json_type(j, '$."V4"') AS k_V4,
           json_type(j, '$."V5"') AS k_V5,
           json_type(j, '$."V6"') AS k_V6,
           json_type(j, '$."V7"') AS k_V7,
           json_type(j, '$."V8"') AS k_V8,
           json_type(j, '$."V9"') AS k_V9,
           json_type(j, '$."V10"') AS k_V10,
           json_type(j, '$."V11"') AS k_V11,
           json_type(j, '$."V12"') AS k_V12,
           json_type(j, '$."V13"') AS k_V13,
           json_type(j, '$."V14"') AS k_V14,
           json_type(j, '$."V15"') AS k_V15,
           json_type(j, '$."V16"') AS k_V16,
           json_type(j, '$."V17"') AS k_V17,
           json_type(j, '$."V18"') AS k_V18,
           json_type(j, '$."V19"') AS k_V19,
           json_type(j, '$."V20"') AS k_V20,
           json_type(j, '$."V21"') AS k_V21,
           json_type(j, '$."V22"') AS k_V22,
           json_type(j, '$."V23"') AS k_V23,
           json_type(j, '$."V24"') AS k_V24,
           json_type(j, '$."V25"') AS k_V25,
           json_type(j, '$."V26"') AS k_V26,
           json_type(j, '$."V27"') AS k_V27,
           json_type(j, '$."V28"') AS k_V28,
           json_type(j, '$."Amount"') AS k_card_amount,
           json_type(j, '$."Class"') AS k_Class,
           json_type(j, '$."step"') AS k_step,
           json_type(j, '$."type"') AS k_type,
           json_type(j, '$."amount"') AS k_bank_amount,
           json_type(j, '$."bank_amount"') AS k_bank_amount_alias,
           json_type(j, '$."nameOrig"') AS k_nameOrig,
           json_type(j, '$."oldbalanceOrg"') AS k_oldbalanceOrg,
           json_type(j, '$."newbalanceOrig"') AS k_newbalanceOrig,
           json_type(j, '$."nameDest"') AS k_nameDest,
           json_type(j, '$."oldbalanceDest"') AS k_oldbalanceDest,
           json_type(j, '$."newbalanceDest"') AS k_newbalanceDest,
           json_type(j, '$."isFraud"') AS k_isFraud,
           json_type(j, '$."isFlaggedFraud"') AS k_isFlaggedFraud,
           json_type(j, '$."data_source"') AS k_data_source
    FROM m
)
SELECT partition_no, msg_offset, publish_ts, decode(value) AS payload,
       CASE WHEN j IS NULL THEN 'malformed' ELSE 'mistyped' END AS reason
FROM k
WHERE j IS NULL
   OR coalesce(k_Time IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V1 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V2 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V3 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V4 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V5 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V6 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V7 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V8 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V9 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V10 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V11 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V12 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V13 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V14 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V15 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V16 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V17 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V18 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V19 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V20 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V21 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V22 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V23 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V24 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V25 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V26 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V27 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_V28 IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_card_amount IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce((k_Class IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY') OR (k_Class IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE)) AND NOT (TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647))), false)
          OR coalesce((k_step IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY') OR (k_step IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE)) AND NOT (TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647))), false)
          OR coalesce(k_type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_bank_amount IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_bank_amount_alias IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_nameOrig IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_oldbalanceOrg IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_newbalanceOrig IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_nameDest IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_oldbalanceDest IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce(k_newbalanceDest IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
          OR coalesce((k_isFraud IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY') OR (k_isFraud IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE)) AND NOT (TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647))), false)
          OR coalesce((k_isFlaggedFraud IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY') OR (k_isFlaggedFraud IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE)) AND NOT (TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647))), false)
          OR coalesce(k_data_source IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY'), false)
