"""Table and temporary storage on the cluster's shared file system."""
