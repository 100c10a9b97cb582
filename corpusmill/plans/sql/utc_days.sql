-- The UTC date on which each raw row was collected.
SELECT row_id, make_timestamp(epoch_us(try_cast(collected_at AS TIMESTAMPTZ)))::DATE AS collected_on
FROM raw_texts
