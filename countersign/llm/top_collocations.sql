WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        regexp_extract_all(
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )),
            '[^\x20\x09]+'
        ) AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) words
        FROM pieces, range(1, 4) sizes(size)
    )
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), inside_longer AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM inside_longer i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f
    )
), scored AS (
    SELECT
        c.lang,
        array_to_string(c.words, ' ') AS phrase,
        c.f AS a,
        head.f AS l,
        tail.f AS r,
        (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY 1) USING (lang)
QUALIFY rank <= 2000
