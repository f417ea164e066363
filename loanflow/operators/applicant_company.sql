-- Applicant parties joined to the exact company version they name, with the ownership type name.
SELECT p.app_id, p.party_id, c.trade_name, o.name AS ownership_type_name
FROM app_party p
JOIN code_list t ON t.code_set = 'party_type' AND t.code_id = p.party_type_id AND t.is_applicant = 1
JOIN company c ON c.party_id = p.party_id AND c.begin_ts = p.company_begin_ts
LEFT JOIN code_list o ON o.code_set = 'ownership_type' AND o.code_id = c.ownership_type_id
WHERE p.party_type_id = 1
