SELECT r.ledger_id, r.snapshot_at, r.responses, pg.pages, r.last_response,
  (r.first_response = 0 AND r.responses = r.last_response + 1 AND r.with_more = r.responses - 1 AND NOT r.last_more) AS complete
FROM (SELECT ledger_id, snapshot_at, count(*) AS responses, CAST(max(response_no) AS INTEGER) AS last_response,
        min(response_no) AS first_response, count(*) FILTER (WHERE more) AS with_more, arg_max(more, response_no) AS last_more
      FROM (SELECT ledger_id, snapshot_at, response_no, bool_or(has_more) AS more FROM landed_pages GROUP BY ALL)
      GROUP BY ALL) r
JOIN (SELECT ledger_id, snapshot_at, count(DISTINCT page_id) AS pages FROM landed_pages GROUP BY ALL) pg
USING (ledger_id, snapshot_at)
