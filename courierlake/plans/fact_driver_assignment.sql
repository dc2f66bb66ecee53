WITH {{typed_pings}}, {{assignments}}
SELECT * FROM fact_assign
