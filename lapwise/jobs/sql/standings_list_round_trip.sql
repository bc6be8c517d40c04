SELECT season_id, fetched_at, entrant_id AS driver_id,
       CASE WHEN constructor_names IS NOT NULL THEN concat('[', array_to_string([
           CASE WHEN contains(name, '''') AND NOT contains(name, '"')
                THEN '"' || replace(name, '\', '\\') || '"'
                ELSE '''' || replace(replace(name, '\', '\\'), '''', '\''') || '''' END
           FOR name IN constructor_names], ', '), ']') END AS names_text,
       constructor_names
FROM (
    SELECT *, [team.name FOR team IN constructors IF team.name IS NOT NULL] AS constructor_names
    FROM standings
    WHERE kind = 'driver'
)
