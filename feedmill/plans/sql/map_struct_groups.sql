SELECT row_id, unnest([1, 2, 3]) AS pos, unnest(['email', 'phone', 'web']) AS kind,
    unnest([email, phones, websites]) AS contact
FROM clean_dealers
WHERE accepted
