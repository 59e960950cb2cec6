-- Facts whose report key (stat_day, ad_uniqid, client) is complete, over a `facts` view.
SELECT * FROM facts WHERE stat_day IS NOT NULL AND ad_uniqid IS NOT NULL AND client IS NOT NULL
