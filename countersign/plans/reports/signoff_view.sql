-- A review's rows are the product of four factors: its associations, covered models, platform links
-- and user rows. Each factor is cut into chunks, and each combination of chunks is a cell. Most
-- reviews are one or two cells and a busy one is thousands.
--
-- A first pass only counts. From the counts alone follow the chunks, and how many report rows come
-- before each. A second pass sends every value straight to its cells, which are dealt out evenly
-- and multiplied out last. So no task gets a whole busy review, no window holds a text or an array,
-- and no report row is ever shuffled. Where a reader asks for few columns, Spark can leave the
-- texts and dates of the others out of the scans and shuffles.
WITH active AS (
    SELECT * FROM {reviews} WHERE is_active = $active AND dsr_id IS NOT NULL
),
-- Both passes know a value by its lot. Ids are hashed as text, so that the numbering does not
-- depend on how wide they are stored. Equal user rows are numbered, or they would share one lot.
links AS (
    SELECT *, pmod(hash(string(id)), $lots) AS lot
    FROM {associations}
    WHERE is_active = $active AND model_id IS NOT NULL
),
platforms AS (
    SELECT *, pmod(hash(string(id)), $lots) AS lot FROM {platform_links}
),
people AS (
    SELECT *, pmod(hash(full_name, copy), $lots) AS lot
    FROM (
        SELECT user_id, full_name, explode(sequence(1, count(*))) AS copy FROM {users} GROUP BY 1, 2
    )
),
-- Both passes start from these rows and join the submission to them on the same terms, so Spark
-- scans and shuffles them once wherever both need the same columns.
staffed AS (
    SELECT dsr_id, model_id, source_id, zeroifnull(lot) AS lot, copy, full_name
    FROM active LEFT JOIN people ON user_id = dsr_reviewer_id
),

-- The first pass. One shuffle of the counts by review serves all groupings and windows within it.
tallies AS (
    SELECT /*+ REPARTITION(dsr_id) */
        dsr_id, kind, model_id, lot, if(kind IN ('review', 'model'), 1, count(*)) AS size
    FROM (
        SELECT
            dsr_id,
            kind,
            CASE kind WHEN 'review' THEN s.model_id WHEN 'model' THEN r.model_id END AS model_id,
            if(kind = 'name', lot, 0) AS lot
        FROM staffed r
        LEFT JOIN {submissions} s ON submission_id = source_id AND submission_id <=> source_id
        LATERAL VIEW explode(array('review', 'model', 'name')) AS kind
        UNION ALL SELECT dsr_id, 'model', ims_model_number_child, 0 FROM {child_links}
        UNION ALL SELECT dsr_id, 'link', model_id, lot FROM links
        UNION ALL SELECT dsr_id, 'platform', NULL, lot FROM platforms
    )
    GROUP BY dsr_id, kind, model_id, lot
),
-- An association on the submission's model shows under every covered model, others under their own.
lots AS (
    SELECT
        dsr_id,
        kind,
        factor,
        if(kind = 'link', model_id, NULL) AS on_model,
        if(kind = 'model', pmod(hash(string(model_id)), $lots), lot) AS lot,
        sum(size) AS size
    FROM (
        SELECT
            *,
            CASE
                WHEN kind != 'link' THEN kind
                WHEN bool_or(kind = 'review') OVER (PARTITION BY dsr_id, model_id) THEN 'every'
                WHEN bool_or(kind = 'model') OVER (PARTITION BY dsr_id, model_id) THEN 'own'
            END AS factor
        FROM tallies
    )
    WHERE factor IS NOT NULL AND dsr_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
),
-- Rows are totalled by review, by range of a million ids and by era of a million ranges. A review
-- starts after the earlier eras, the earlier ranges of its era and the earlier reviews of its
-- range, so no window holds many rows.
totals AS (
    SELECT id_era, id_range, dsr_id, nvl2(dsr_id, id_range, NULL) AS in_range, sum(size) AS size
    FROM (
        SELECT
            dsr_id,
            dsr_id DIV 1000000 AS id_range,
            dsr_id DIV 1000000000000 AS id_era,
            (
                sum(if(factor = 'every', size, 0)) * sum(if(factor = 'model', size, 0))
                    + sum(if(factor = 'own', size, 0))
            )
                * greatest(sum(if(factor = 'platform', size, 0)), 1)
                * sum(if(factor = 'name', size, 0)) AS size
        FROM lots
        GROUP BY dsr_id
    )
    GROUP BY id_era, ROLLUP (id_range, dsr_id)
),
among_siblings AS (
    SELECT
        *,
        sum(size) OVER (
            PARTITION BY in_range, nvl2(id_range, id_era, NULL) ORDER BY id_era, id_range, dsr_id
        ) - size AS earlier
    FROM totals
),
range_starts AS (
    SELECT
        *,
        earlier + max(nvl2(id_range, NULL, earlier)) OVER (PARTITION BY id_era, in_range) AS start
    FROM among_siblings
),
-- The grouping shows Spark that reviews are unique here, so it skips all this if view_id is unread.
review_starts AS (
    SELECT dsr_id, max(start) AS start
    FROM (SELECT dsr_id, earlier + max(start) OVER (PARTITION BY id_range) start FROM range_starts)
    GROUP BY dsr_id
),
measured AS (
    SELECT
        *,
        sum(size) OVER (PARTITION BY dsr_id, factor ORDER BY on_model, lot) - size AS earlier,
        sum(if(factor = 'every', size, 0)) OVER review AS n_every,
        sum(if(factor = 'own', size, 0)) OVER review AS n_own,
        sum(if(factor = 'model', size, 0)) OVER review AS n_models,
        sum(if(factor = 'platform', size, 0)) OVER review AS n_platforms,
        sum(if(factor = 'name', size, 0)) OVER review AS n_names
    FROM lots
    WINDOW review AS (PARTITION BY dsr_id)
),
-- Chunks grow with the root of the largest factor, which balances their number against their size,
-- until they hold about 4,096 values. Those of the own associations count down from -1.
-- Only a chunk's least `skipped` counts, so the first chunk has that throughout, which packs well.
routes AS (
    SELECT
        dsr_id,
        kind,
        on_model,
        lot,
        if(factor = 'own', -1 - earlier DIV span, earlier DIV span) AS chunk,
        -((n_own + span - 1) DIV span) AS first_link,
        (n_every + span - 1) DIV span - 1 AS last_link,
        (n_models - 1) DIV span AS last_model,
        (n_platforms - 1) DIV span AS last_platform,
        (n_names - 1) DIV span AS last_name_chunk,
        n_platforms > 0 AS has_platforms,
        CASE factor
            WHEN 'review' THEN start
            WHEN 'name' THEN ahead
            WHEN 'platform' THEN n_names * ahead
            WHEN 'model' THEN pair_rows * ahead
            WHEN 'every' THEN pair_rows * n_models * ahead
            WHEN 'own' THEN pair_rows * (n_models * n_every + ahead)
        END AS skipped
    FROM (
        SELECT
            *,
            n_names * greatest(n_platforms, 1) AS pair_rows,
            least(ceil(4 * sqrt(greatest(n_every, n_own, n_models, n_platforms, n_names))), 4096)
                AS span,
            if(earlier < span, 0, earlier) AS ahead
        FROM measured LEFT JOIN review_starts USING (dsr_id)
        WHERE least(n_names, n_every + if(factor = 'model', 0, n_own)) > 0
    )
),

-- The second pass. A review's submission travels with its user rows, of which every cell gets one.
-- By = Spark sees that this lookup can be left out if unread, and <=> lets it split a hot key.
with_models AS (
    SELECT
        dsr_id, kind, model_id, lot, copy AS id, full_name AS text,
        NULL AS entity_id, NULL AS association_date,
        if(kind = 'name', struct(source_id, submission_model_id, submission_status), NULL)
            AS standing
    FROM staffed
    LEFT JOIN (
        SELECT
            submission_id,
            any_value(model_id) AS submission_model_id,
            any_value(submission_status) AS submission_status
        FROM {submissions}
        GROUP BY submission_id
    ) ON submission_id = source_id AND submission_id <=> source_id
    LATERAL VIEW explode(array('model', 'name')) AS kind
    UNION ALL
    SELECT dsr_id, 'model', ims_model_number_child, 0, NULL, NULL, NULL, NULL, NULL
    FROM {child_links}
    UNION ALL
    SELECT dsr_id, 'link', model_id, lot, id, entity_type, entity_id, association_date, NULL
    FROM links
),
contents AS (
    SELECT
        dsr_id,
        kind,
        if(kind = 'model', pmod(hash(string(model_id)), $lots), lot) AS lot,
        id, text,
        if(kind = 'name', NULL, model_id) AS model_id,
        if(kind = 'model', model_name, NULL) AS covered_name,
        if(kind = 'link', model_name, NULL) AS linked_name,
        entity_id, association_date, standing,
        NULL AS platform, NULL AS dsr_title, NULL AS dsr_status, NULL AS form
    FROM with_models LEFT JOIN {models} USING (model_id)
    UNION ALL
    SELECT
        dsr_id, 'platform', lot, id, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
        i.production_platform, NULL, NULL, NULL
    FROM platforms
    LEFT JOIN (
        SELECT fact_impl_sys_id, $production_platform AS production_platform
        FROM {implementations} LEFT JOIN {systems} USING (sys_id)
    ) i ON i.fact_impl_sys_id = fact_sys_id
    UNION ALL
    SELECT
        dsr_id, 'review', 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
        NULL, dsr_title, t.dsr_status,
        struct(
            deployment_prior_to_approval, rationale, impl_testing_due_date,
            target_deployment_date, actual_deployment_date, release_identifier,
            r.audit_created_date_time, r.updated_date_time, dsr_closure_date
        )
    FROM active r LEFT JOIN {statuses} t ON t.dsr_status_id = r.dsr_status_id
),
dealt AS (
    SELECT /*+ REPARTITION({tasks_wide}, dsr_id, link_at, model_at, platform_at, name_at) */
        c.*, skipped, has_platforms, link_at, model_at, platform_at, name_at
    FROM contents c
    JOIN routes r ON r.dsr_id = c.dsr_id AND r.kind = c.kind AND r.lot <=> c.lot
        AND on_model <=> if(c.kind = 'link', model_id, NULL)
    LATERAL VIEW explode(
        if(c.kind = 'link', array(chunk), sequence(if(c.kind = 'model', 0, first_link), last_link))
    ) AS link_at
    LATERAL VIEW explode(
        if(c.kind = 'model', array(chunk), sequence(0, if(link_at < 0, 0, last_model)))
    ) AS model_at
    LATERAL VIEW explode(
        if(c.kind = 'platform', array(chunk), sequence(0, last_platform))
    ) AS platform_at
    LATERAL VIEW explode(if(c.kind = 'name', array(chunk), sequence(0, last_name_chunk))) AS name_at
),
cells AS (
    SELECT
        dsr_id,
        link_at >= 0 AS under_every_model,
        any_value(dsr_title) FILTER (WHERE kind = 'review') AS dsr_title,
        any_value(dsr_status) FILTER (WHERE kind = 'review') AS dsr_status,
        any_value(standing, true) AS standing,
        any_value(form, true) AS form,
        sort_array(
            collect_list(struct(id, model_id, text, entity_id, association_date, linked_name))
                FILTER (WHERE kind = 'link')
        ) AS link_values,
        -- The same order, for readers who need an association's model but not its details.
        sort_array(collect_list(struct(id, model_id)) FILTER (WHERE kind = 'link' AND link_at < 0))
            AS link_models,
        if(
            link_at >= 0,
            sort_array(collect_set(struct(model_id, covered_name)) FILTER (WHERE kind = 'model')),
            array(NULL)
        ) AS models,
        if(
            any_value(has_platforms),
            sort_array(collect_list(struct(id, platform)) FILTER (WHERE kind = 'platform')),
            array(NULL)
        ) AS platform_values,
        sort_array(collect_list(struct(text, id)) FILTER (WHERE kind = 'name')) AS name_values,
        -- Blanks are multiplied out in place of those values, which are needed only if read.
        array_repeat(0, int(count_if(kind = 'link'))) AS links,
        array_repeat(0, if(any_value(has_platforms), int(count_if(kind = 'platform')), 1))
            AS platforms,
        array_repeat(0, int(count_if(kind = 'name'))) AS names,
        min(skipped) FILTER (WHERE kind = 'review')
            + min(skipped) FILTER (WHERE kind = 'link') AS start,
        zeroifnull(min(skipped) FILTER (WHERE kind = 'model')) AS skipped_per_link,
        zeroifnull(min(skipped) FILTER (WHERE kind = 'platform')) AS skipped_per_model,
        min(skipped) FILTER (WHERE kind = 'name') AS skipped_per_platform
    FROM dealt
    GROUP BY dsr_id, link_at, model_at, platform_at, name_at
),
multiplied AS (
    SELECT
        1 + start + size(links) * (
            skipped_per_link + size(models) * (
                skipped_per_model + size(platforms) * skipped_per_platform
            )
        ) + name_no + size(names) * (
            platform_no + size(platforms) * (model_no + size(models) * bigint(link_no))
        ) AS view_id,
        link_values[link_no] AS link,
        platform_values[platform_no].platform AS production_platform,
        name_values[name_no] AS person,
        if(under_every_model, model.model_id, link_models[link_no].model_id) AS model_id,
        if(under_every_model, model.covered_name, link.linked_name) AS model_name,
        link.entity_id AS entity_id,
        dsr_id, dsr_title, dsr_status, standing.*, form.*
    FROM cells
    LATERAL VIEW posexplode(links) AS link_no, blank_link
    LATERAL VIEW posexplode(models) AS model_no, model
    LATERAL VIEW posexplode(platforms) AS platform_no, blank_platform
    LATERAL VIEW posexplode(names) AS name_no, blank_name
)
SELECT
    view_id,
    dsr_id,
    link.text AS entity_type,
    entity_id,
    model_id,
    model_name,
    $is_source AS is_source,
    link.association_date,
    $entity_in_progress AS entity_in_progress,
    dsr_title AS title,
    production_platform,
    deployment_prior_to_approval,
    rationale,
    impl_testing_due_date AS implementation_testing_due_date,
    target_deployment_date,
    actual_deployment_date,
    release_identifier,
    person.text AS dsr_reviewer_name,
    $dsr_reviewer_approval AS dsr_reviewer_approval,
    $mrm_acknowledgement AS mrm_acknowledgement,
    dsr_status,
    audit_created_date_time AS audit_creation_date,
    updated_date_time AS audit_update_date,
    dsr_closure_date AS audit_closure_date
FROM multiplied
