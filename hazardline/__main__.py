from hazardline.cli import main

main()
