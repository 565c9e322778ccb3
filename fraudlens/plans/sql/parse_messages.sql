-- Every message decoded into the card and bank envelope; corrupt ones marked.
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
SELECT partition_no, msg_offset,
       CASE WHEN k_Time IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."Time"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."Time"') AS DOUBLE) END AS "Time",
       CASE WHEN k_V1 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V1"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V1"') AS DOUBLE) END AS "V1",
       CASE WHEN k_V2 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V2"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V2"') AS DOUBLE) END AS "V2",
       CASE WHEN k_V3 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V3"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V3"') AS DOUBLE) END AS "V3",
       CASE WHEN k_V4 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V4"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V4"') AS DOUBLE) END AS "V4",
       CASE WHEN k_V5 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V5"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V5"') AS DOUBLE) END AS "V5",
       CASE WHEN k_V6 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V6"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V6"') AS DOUBLE) END AS "V6",
       CASE WHEN k_V7 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V7"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V7"') AS DOUBLE) END AS "V7",
       CASE WHEN k_V8 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V8"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V8"') AS DOUBLE) END AS "V8",
       CASE WHEN k_V9 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V9"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V9"') AS DOUBLE) END AS "V9",
       CASE WHEN k_V10 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V10"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V10"') AS DOUBLE) END AS "V10",
       CASE WHEN k_V11 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V11"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V11"') AS DOUBLE) END AS "V11",
       CASE WHEN k_V12 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V12"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V12"') AS DOUBLE) END AS "V12",
       CASE WHEN k_V13 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V13"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V13"') AS DOUBLE) END AS "V13",
       CASE WHEN k_V14 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V14"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V14"') AS DOUBLE) END AS "V14",
       CASE WHEN k_V15 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V15"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V15"') AS DOUBLE) END AS "V15",
       CASE WHEN k_V16 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V16"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V16"') AS DOUBLE) END AS "V16",
       CASE WHEN k_V17 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V17"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V17"') AS DOUBLE) END AS "V17",
       CASE WHEN k_V18 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V18"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V18"') AS DOUBLE) END AS "V18",
       CASE WHEN k_V19 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V19"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V19"') AS DOUBLE) END AS "V19",
       CASE WHEN k_V20 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V20"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V20"') AS DOUBLE) END AS "V20",
       CASE WHEN k_V21 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V21"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V21"') AS DOUBLE) END AS "V21",
       CASE WHEN k_V22 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V22"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V22"') AS DOUBLE) END AS "V22",
       CASE WHEN k_V23 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V23"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V23"') AS DOUBLE) END AS "V23",
       CASE WHEN k_V24 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V24"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V24"') AS DOUBLE) END AS "V24",
       CASE WHEN k_V25 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V25"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V25"') AS DOUBLE) END AS "V25",
       CASE WHEN k_V26 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V26"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V26"') AS DOUBLE) END AS "V26",
       CASE WHEN k_V27 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V27"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V27"') AS DOUBLE) END AS "V27",
       CASE WHEN k_V28 IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."V28"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."V28"') AS DOUBLE) END AS "V28",
       CASE WHEN k_card_amount IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."Amount"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."Amount"') AS DOUBLE) END AS "card_amount",
       CASE WHEN k_Class IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(j, '$."Class"') AS DOUBLE) AS INTEGER) END AS "Class",
       CASE WHEN k_step IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(j, '$."step"') AS DOUBLE) AS INTEGER) END AS "step",
       CASE WHEN k_type = 'VARCHAR' THEN json_extract_string(j, '$."type"') END AS "type",
       CASE WHEN k_bank_amount IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."amount"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."amount"') AS DOUBLE) END AS "bank_amount",
       CASE WHEN k_bank_amount_alias IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."bank_amount"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."bank_amount"') AS DOUBLE) END AS "bank_amount_alias",
       CASE WHEN k_nameOrig = 'VARCHAR' THEN json_extract_string(j, '$."nameOrig"') END AS "nameOrig",
       CASE WHEN k_oldbalanceOrg IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."oldbalanceOrg"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."oldbalanceOrg"') AS DOUBLE) END AS "oldbalanceOrg",
       CASE WHEN k_newbalanceOrig IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."newbalanceOrig"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."newbalanceOrig"') AS DOUBLE) END AS "newbalanceOrig",
       CASE WHEN k_nameDest = 'VARCHAR' THEN json_extract_string(j, '$."nameDest"') END AS "nameDest",
       CASE WHEN k_oldbalanceDest IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."oldbalanceDest"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."oldbalanceDest"') AS DOUBLE) END AS "oldbalanceDest",
       CASE WHEN k_newbalanceDest IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."newbalanceDest"') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$."newbalanceDest"') AS DOUBLE) END AS "newbalanceDest",
       CASE WHEN k_isFraud IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(j, '$."isFraud"') AS DOUBLE) AS INTEGER) END AS "isFraud",
       CASE WHEN k_isFlaggedFraud IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND NOT isnan(TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE)) AND TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(json_extract_string(j, '$."isFlaggedFraud"') AS DOUBLE) AS INTEGER) END AS "isFlaggedFraud",
       CASE WHEN k_data_source = 'VARCHAR' THEN json_extract_string(j, '$."data_source"') END AS "data_source",
       j IS NULL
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
          OR coalesce(k_data_source IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY'), false) AS is_corrupt
FROM k
