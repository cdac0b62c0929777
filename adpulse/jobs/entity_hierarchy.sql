-- One row per ad group with its campaign and account (copies are identical).
SELECT DISTINCT ad_group_id, ad_group_name, ad_group_status, campaign_id, campaign_name, campaign_status,
       campaign_start_date, account_id, account_name, currency
FROM ad_group_mapping
