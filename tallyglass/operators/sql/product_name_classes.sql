-- DuckDB's levenshtein counts bytes, so this statement holds for names in ASCII.
WITH RECURSIVE listed AS (
    SELECT DISTINCT name, website_url, trim(regexp_replace(lower(name), '[\pZ\t-\r\x85]+', ' ', 'g')) AS spelling
    FROM (
        SELECT website_url, unnest(result.products).name AS name
        FROM scrapes
        WHERE status = 'completed' AND coalesce(error, '') = ''
    )
    WHERE spelling <> ''
), spellings AS (
    SELECT spelling, count(DISTINCT website_url) AS own_sites FROM listed GROUP BY spelling
), links AS (
    SELECT one.spelling, other.spelling AS neighbour
    FROM spellings AS one, spellings AS other
    WHERE levenshtein(one.spelling, other.spelling) <= least(2, length(one.spelling) // 5, length(other.spelling) // 5)
), reached AS (
    SELECT spelling, spelling AS member FROM spellings
    UNION
    SELECT reached.spelling, neighbour FROM reached JOIN links ON links.spelling = member
), classes AS (
    SELECT reached.spelling, first(member ORDER BY own_sites DESC, member) AS standard_name,
           count(DISTINCT member) AS spellings, count(DISTINCT website_url) AS sites
    FROM reached JOIN spellings ON spellings.spelling = member JOIN listed ON listed.spelling = member
    GROUP BY reached.spelling
)
SELECT DISTINCT name, standard_name, spellings, sites FROM listed JOIN classes USING (spelling)
