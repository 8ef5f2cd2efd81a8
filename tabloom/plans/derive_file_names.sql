-- Saved file name per fetch: Content-Disposition name for file-host URLs, else the URL's last segment.
SELECT fetch_id,
  CASE WHEN COALESCE(regexp_matches(url, '^https?://drive\.filebox\.test/uc\?id=.*$'), FALSE)
       THEN CASE WHEN regexp_matches(content_disposition, 'filename="(.*)"') THEN regexp_extract(content_disposition, 'filename="(.*)"', 1) END
       ELSE regexp_extract(url, '([^/]*)$', 1) END AS file_name
FROM download_log
