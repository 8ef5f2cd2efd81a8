-- URLs pointing at the file host's direct download address.
SELECT fetch_id, url, COALESCE(regexp_matches(url, '^https?://drive\.filebox\.test/uc\?id=.*$'), FALSE) AS is_drive
FROM download_log
