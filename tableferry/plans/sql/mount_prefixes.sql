SELECT mount_point, 'dbfs:' || mount_point || '/' AS mounted_as,
       if(ends_with(mount_source, '/'), mount_source, mount_source || '/') AS mount_root
FROM mounts
