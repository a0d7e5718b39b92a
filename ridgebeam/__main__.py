from ridgebeam.cli import main

main()
