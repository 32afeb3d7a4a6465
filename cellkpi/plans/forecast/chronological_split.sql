-- The first four fifths of each operator's windows train, the rest test.
SELECT operator_id, window_no, target_hour, target,
       if(window_no < 4 * count(*) OVER (PARTITION BY operator_id) // 5, 'train', 'test')
           AS split_name
FROM ${sequence_windows}
