VALUES (1, 'd-M-yyyy', '\d\d?-\d\d?-\d{4}'),
       (2, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}'),
       (3, 'yyyy-M-d', '\d{4}-\d\d?-\d\d?'),
       (4, 'yyyy/M/d', '\d{4}/\d\d?/\d\d?'),
       (5, 'M/d/yyyy', '\d\d?/\d\d?/\d{4}')
