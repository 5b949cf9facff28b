SELECT f.category, coalesce(g.macro_group, 'Outros') AS macro_group FROM (SELECT DISTINCT category FROM flat) f LEFT JOIN category_groups g USING (category)
