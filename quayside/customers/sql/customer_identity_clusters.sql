-- uses: current_accounts
WITH RECURSIVE members(member_id, email, phone, number) AS (
    SELECT 'erp:' || CustomerNo, EMailAddress, PhoneNo, CustomerNo FROM erp_customers
    UNION ALL
    SELECT 'crm:' || id, billing__email__c, phone, customer__no__c FROM current_accounts
), identifiers AS (
    SELECT member_id, unnest([
        CASE WHEN contains(email, '@') THEN 'e' || lower(trim(email, ' ')) END,
        CASE WHEN regexp_matches(phone, '([0-9][^0-9]*){7}') THEN 'p' || regexp_replace(phone, '[^0-9]', '', 'g') END,
        'n' || nullif(upper(trim(number, ' ')), '')]) AS identifier
    FROM members
), links AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other FROM identifiers a JOIN identifiers b USING (identifier)
), reach AS (
    SELECT member_id, member_id AS mate FROM members
    UNION
    SELECT member_id, other FROM reach JOIN links ON one = mate
)
SELECT member_id, min(mate) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY member_id
