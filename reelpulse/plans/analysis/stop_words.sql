SELECT unnest(string_split(
    'the and but for with from are was this that you your our how what why when get use using ' ||
    'make making best new top most more full free easy simple complete guide', ' ')) AS word
