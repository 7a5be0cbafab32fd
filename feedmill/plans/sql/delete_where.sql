SELECT stored_id, channel, collection_name, min(market_id) AS market_id, doc_json
FROM stored_docs d JOIN markets m ON collection_name = primary_model AND is_in_scope(d, m)
WHERE soft_del = '1'
GROUP BY stored_id, channel, collection_name, doc_json
