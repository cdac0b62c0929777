-- Display label of each network code.
SELECT DISTINCT network, CASE network
  WHEN 'CONTENT' THEN 'Display' WHEN 'SEARCH' THEN 'Search' WHEN 'SEARCH_PARTNERS' THEN 'Search Partners'
  WHEN 'YOUTUBE_SEARCH' THEN 'YouTube Search' WHEN 'YOUTUBE_WATCH' THEN 'YouTube Videos'
  WHEN 'YOUTUBE' THEN 'YouTube' WHEN 'CONNECTED_TV' THEN 'Connected TV' ELSE network END AS network_label
FROM ad_group_stats
