SELECT productid, now.division, now.gender, now.category, revision_id,
       CASE WHEN listed.productid IS NULL THEN 'inserted'
            WHEN (now.division, now.gender, now.category)
                 IS DISTINCT FROM (listed.division, listed.gender, listed.category)
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM revised_products AS now LEFT JOIN products AS listed USING (productid)
