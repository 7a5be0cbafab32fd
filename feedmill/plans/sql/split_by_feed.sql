SELECT row_id, market_id, feed_no, person_id, if(feed_no IN (2, 3), 'taken', 'kept') AS side
FROM accepted_persons
