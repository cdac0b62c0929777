-- Standard banner size, text bin, raw size or orientation.
WITH placed AS (SELECT DISTINCT a.asset_id, a.field_type FROM (SELECT unnest(assets) AS a FROM ad_snapshots)),
cat AS (SELECT DISTINCT * FROM asset_catalog),
pc AS (SELECT p.asset_id, p.field_type, c.* EXCLUDE (asset_id) FROM placed p LEFT JOIN cat c USING (asset_id)),
r AS (SELECT *, width || 'x' || height AS s FROM pc)
SELECT asset_id, field_type,
  coalesce(
    CASE WHEN asset_type IN ('IMAGE', 'MEDIA_BUNDLE') THEN
      CASE WHEN s IN ('1200x628', '1200x627', '600x314', '2400x1256') THEN '1200x628'
           WHEN s IN ('320x480', '640x960') THEN '320x480' WHEN s IN ('480x320', '960x640') THEN '480x320'
           WHEN s IN ('300x250', '600x500') THEN '300x250' WHEN s IN ('300x50', '600x100') THEN '300x50'
           WHEN s IN ('320x50', '640x100') THEN '320x50' WHEN s IN ('320x100', '640x200') THEN '320x100'
           WHEN s IN ('728x90', '1456x180') THEN '728x90' WHEN s IN ('250x250', '500x500') THEN '250x250'
           WHEN s IN ('240x400', '480x800') THEN '240x400' END END,
    CASE WHEN field_type = 'HEADLINE' THEN CASE WHEN length(text) <= 20 THEN '0-20 symbols'
                                                WHEN length(text) > 20 THEN '20+ symbols' END
         WHEN field_type = 'DESCRIPTION' THEN CASE WHEN length(text) <= 30 THEN '0-30 symbols'
              WHEN length(text) <= 60 THEN '31-60 symbols' WHEN length(text) > 60 THEN '60+ symbols' END END,
    CASE WHEN asset_type IN ('IMAGE', 'MEDIA_BUNDLE') THEN s END,
    CASE WHEN asset_type = 'YOUTUBE_VIDEO' THEN orientation END) AS refined_size
FROM r
