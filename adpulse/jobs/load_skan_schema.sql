-- The decoding table's seven columns, rows unchanged.
SELECT app_id, skan_conversion_value, skan_event_count, skan_event_value_low, skan_event_value_high,
  skan_event_value_mean, skan_mapped_event FROM skan_schema
