-- Accounts owning a campaign that has snapshots.
SELECT DISTINCT account_id FROM ad_group_mapping
WHERE campaign_id IN (SELECT campaign_id FROM campaign_snapshots) AND account_id IS NOT NULL
