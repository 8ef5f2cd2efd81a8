-- What the downloader does next with each logged fetch.
WITH h AS (
  SELECT *, COALESCE(regexp_matches(url, '^https?://drive\.filebox\.test/uc\?id=.*$'), FALSE) AS is_drive,
    list_filter(list_transform(regexp_split_to_array(body, '\r\n|\r|\n'), lambda l:
      CASE WHEN regexp_matches(l, 'href="(/uc\?export=download[^"]+)')
             THEN 'https://drive.filebox.test' || replace(regexp_extract(l, 'href="(/uc\?export=download[^"]+)', 1), '&amp;', '&')
           WHEN regexp_matches(l, 'confirm=([^;&]+)') THEN regexp_extract(l, 'confirm=([^;&]+)', 1)
           WHEN regexp_matches(l, '"downloadUrl":"([^"]+)')
             THEN replace(replace(regexp_extract(l, '"downloadUrl":"([^"]+)', 1), '\u003d', '='), '\u0026', '&')
      END), lambda x: x IS NOT NULL)[1] AS link
  FROM download_log
), o AS (
  SELECT *, CASE WHEN content_disposition IS NOT NULL THEN 'file' WHEN NOT is_drive THEN 'saved_page'
                 WHEN link IS NOT NULL THEN 'follow' ELSE 'denied' END AS outcome
  FROM h
)
SELECT fetch_id, is_drive, outcome, CASE WHEN outcome = 'follow' THEN link END AS next_link,
  CASE WHEN outcome IN ('file', 'saved_page') THEN
    CASE WHEN is_drive THEN CASE WHEN regexp_matches(content_disposition, 'filename="(.*)"') THEN regexp_extract(content_disposition, 'filename="(.*)"', 1) END
         ELSE regexp_extract(url, '([^/]*)$', 1) END END AS file_name
FROM o
