-- First matching confirmation-page rule per page, lines in order.
WITH h AS (
  SELECT fetch_id,
    list_filter(list_transform(regexp_split_to_array(body, '\r\n|\r|\n'), lambda l:
      CASE WHEN regexp_matches(l, 'href="(/uc\?export=download[^"]+)')
             THEN {'rule': 'export', 'link': 'https://drive.filebox.test' || replace(regexp_extract(l, 'href="(/uc\?export=download[^"]+)', 1), '&amp;', '&')}
           WHEN regexp_matches(l, 'confirm=([^;&]+)')
             THEN {'rule': 'confirm', 'link': regexp_extract(l, 'confirm=([^;&]+)', 1)}
           WHEN regexp_matches(l, '"downloadUrl":"([^"]+)')
             THEN {'rule': 'download_url', 'link': replace(replace(regexp_extract(l, '"downloadUrl":"([^"]+)', 1), '\u003d', '='), '\u0026', '&')}
      END), lambda x: x IS NOT NULL) AS hits
  FROM download_log WHERE body IS NOT NULL
)
SELECT fetch_id, hits[1].rule AS rule, hits[1].link AS link FROM h
