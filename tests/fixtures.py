"""Small hand-made census inputs with hand-derived expected results.

All names and figures are made up for the tests."""

TOTALS_CSV = '''Country or Area,Year,Area,Sex,City,City type,Record Type,Reliability,Source Year,Value,Value Footnotes
Alba,2010,Total,Both Sexes,Ash,City proper,Census,Final,2011,900000,
Alba,2015,Total,Both Sexes,Ash,City proper,Estimate,Final,2016,1000000,
Alba,2015,Total,Both Sexes,Birch,City proper,Estimate,Final,2016,400000,
Alba,2012,Total,Both Sexes,Birch,Urban agglomeration,Estimate,Final,2013,700000,1
Alba,2014,Total,Both Sexes,Cedar,City proper,Census,Final,2015,300000,
Alba,2014,Total,Both Sexes,Cedar,City proper,Estimate,Final,2015,310000,
Alba,2013,Total,Both Sexes,Dune,City proper,Estimate,Final,2014,999999.5,
Alba,2016,Total,Both Sexes,Dune,City proper,Estimate,Final,2017,,
Alba,2015,Total,Both Sexes,Elm,City proper,Estimate,Final,2016,50000.25,
Alba,2015,Total,Both Sexes,Fir,City proper,Estimate,Final,2016,50000.75,
"Bora, Republic of",2011,Total,Both Sexes,Gale,City proper,Census,Final,2012,80000,
"Bora, Republic of",2015,Total,Both Sexes,Gale,City proper,Estimate,Final,2016,n/a,
"Bora, Republic of",2015,Total,Both Sexes,Håven,City proper,Estimate,Final,2016,20000,
Cora,2015,Total,Both Sexes,Isle,City proper,Estimate,Final,2016,n/a,
Dora,2015,Total,Both Sexes,,City proper,Estimate,Final,2016,2000000,
footnoteSeqID,Footnote
1,Includes suburbs
'''

COUNTRY_TOTALS = [("Alba", 3810000), ("Bora, Republic of", 20000), ("Dora", 2000000)]
LARGE_CITY_COUNTS = [("Alba", 2), ("Dora", 0)]
LARGEST_CITIES = [
    ("Alba", "Ash", 1000000),
    ("Alba", "Birch", 1100000),
    ("Alba", "Cedar", 610000),
    ("Alba", "Dune", 999999),
    ("Alba", "Elm", 50000),
    ("Bora, Republic of", "Håven", 20000),
    ("Dora", None, 2000000),
]

# country, city, sex, year, value, source_year; city_type is City proper.
BY_SEX_ROWS = [
    ("Alba", "Ash", "Male", 2009, "999", 2010),
    ("Alba", "Ash", "Male", 2010, "100", 2011),
    ("Alba", "Ash", "Male", 2012, "110", 2013),
    ("Alba", "Ash", "Male", 2015, "150", 2016),
    ("Alba", "Ash", "Female", 2010, "100", 2011),
    ("Alba", "Ash", "Female", 2012, "100", 2013),
    ("Alba", "Ash", "Female", 2015, "130", 2016),
    ("Bora", "Gale", "Male", 2010, "200", 2011),
    ("Bora", "Gale", "Male", 2017, "100", 2018),
    ("Bora", "Gale", "Female", 2010, "200", 2011),
    ("Bora", "Gale", "Female", 2016, "180", 2017),
    ("Cora", "Isle", "Male", 2015, "57", 2016),
    ("Cora", "Isle", "Female", 2015, "143", 2016),
    ("Dora", "Jade", "Unknown", 2015, "500", 2016),
    ("Elba", "Kite", "Male", 2010, "100.5", 2011),
    ("Elba", "Kite", "Male", 2011, "100.5", 2012),
    ("Fara", "Lark", "Female", 2010, "100", 2012),
    ("Fara", "Lark", "Female", 2010, "120", 2011),
    ("Fara", "Lark", "Female", 2011, "30", 2012),
    ("Gala", "Moss", "Male", 2010, "100", 2011),
    ("Gala", "Moss", "Male", 2011, "96", 2012),
]

SEX_SHARES = [
    ("Alba", 0.54, 0.46),
    ("Bora", 1.0, 0.0),
    ("Cora", 0.29, 0.72),
    ("Dora", None, None),
    ("Elba", 1.0, 0.0),
    ("Fara", 0.0, 1.0),
    ("Gala", 1.0, 0.0),
]
FASTEST_GROWING = [("Alba", 15.0, 20.0, 10.0), ("Cora", 0.0, 0.0, 0.0)]
FASTEST_DECLINING = [
    ("Fara", -36.11, None, -36.11),
    ("Bora", -15.0, -25.0, -5.0),
    ("Gala", -2.0, -2.0, None),
    ("Elba", -0.5, -0.5, None),
    ("Cora", 0.0, 0.0, 0.0),
]
